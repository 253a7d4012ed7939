"""Readers and writers: Parquet tables, CSV files and folders, raw batch-file lines."""
