"""Column expressions for parsing IDs, timestamps and durations in the logs."""
