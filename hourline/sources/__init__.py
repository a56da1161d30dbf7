"""Readers and writers for Parquet tables, JSON responses, the CSV cache and reports."""
