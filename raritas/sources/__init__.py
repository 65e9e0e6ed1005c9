"""Readers and writers: Parquet tables, JSON arrays, CSV, published tables, grids."""
