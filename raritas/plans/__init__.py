"""The catalog's jobs, each a function of (SparkSession, tables folder)."""
