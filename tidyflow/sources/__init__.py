"""Readers: tables stored as Parquet, CSV files in a folder, CSV texts in a table."""
