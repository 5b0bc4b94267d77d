"""Readers and writers: Parquet, CSV, JSON, catalog tables, JDBC and file listings."""
