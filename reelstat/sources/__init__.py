"""Readers and writers: Parquet tables, CSV and JSON files, CSV export rows and run records."""
