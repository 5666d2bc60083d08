"""Readers and writers for the source tables (Parquet, JDBC, SQLite)."""
