"""Output sinks: Parquet tables, SQL databases and key-value counters."""
