"""Sources and sinks: Parquet tables, object stores and relational databases."""
