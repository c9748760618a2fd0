"""Jobs: conform, star build and load, reports, checks and landing."""
