"""Readers: Parquet tables, listing text files, JSON-lines feeds and CSV lookups."""
