"""Sources and sinks: release tables, landing, seed CSVs and generated series."""
