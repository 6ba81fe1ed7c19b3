"""Readers and writers: parquet tables, CSV exports, boundary features and
the stored tables of a warehouse."""
