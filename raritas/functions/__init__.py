"""Column expressions built only from Spark SQL functions."""
