"""Readers and writers: Parquet tables, CSV, JSON stages, JDBC and versioned snapshots."""
