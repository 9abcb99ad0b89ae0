"""Column expressions for parsing and validating the log's string fields."""
