"""Readers and writers: CSV exports, Parquet tables and the feature store."""
