"""Readers and writers: Parquet tables, CP932 CSV uploads, result tables."""
