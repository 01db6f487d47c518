"""Sources and sinks for purchase data: three CSV input formats, Parquet tables and SQL databases."""
