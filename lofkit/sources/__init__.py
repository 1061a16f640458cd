"""Readers and writers: parquet tables, CSV lines and files, score text outputs."""
