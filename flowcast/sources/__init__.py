"""Readers and writers: Parquet tables, capture CSV, profile CSV, request logs, stored datasets."""
