"""Readers and writers for Parquet directories, catalog tables, relational databases and CSV."""
