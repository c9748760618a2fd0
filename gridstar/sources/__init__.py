"""Sources and sinks: raw tables, landed CSV lines, snapshots and exports."""
