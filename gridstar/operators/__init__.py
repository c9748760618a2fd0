"""Table-level operators: deduplication, numbering, dimensions, checks."""
