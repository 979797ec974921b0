"""Readers and writers: Parquet tables, CSV, JSON, JDBC, HTTP enrichment and managed tables."""
