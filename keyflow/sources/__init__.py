"""Readers for text, JSON, CSV, ORC, Parquet and JDBC input, and small literal tables."""
