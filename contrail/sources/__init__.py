"""Readers and writers: Parquet tables, monthly flight CSV files, raw line tables, lookups."""
