"""Staged writes, atomic publishing and Spark catalog registration for Parquet tables."""
