"""Readers and writers: Parquet tables, JSON files, the catalog and relational databases."""
