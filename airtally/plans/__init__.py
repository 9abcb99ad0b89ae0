"""Named archive analyses. Each takes a SparkSession and data directory and returns a DataFrame."""
