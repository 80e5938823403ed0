"""Sources and sinks: Parquet tables, JSON Lines exports, delimited text."""
