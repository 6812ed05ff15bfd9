"""Readers and writers: Parquet tables, bucket objects, CSV files and databases."""
