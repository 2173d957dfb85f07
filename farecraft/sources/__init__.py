"""Readers and writers: input tables, CSV files, committed Parquet tables and databases."""
