"""Readers and writers for Parquet tables, landed files, committed snapshots and SQL databases."""
