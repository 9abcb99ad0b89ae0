"""Data sources: the Parquet archive, text files and message topics."""
