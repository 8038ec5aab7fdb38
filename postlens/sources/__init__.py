"""Readers and writers: Parquet tables, CSV interchange files and JSON exports."""
