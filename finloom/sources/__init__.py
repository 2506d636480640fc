"""Sources and sinks: CSV, JSON (lines or arrays), Parquet, ORC, catalog tables, quote documents."""
