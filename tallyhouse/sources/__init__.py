"""Readers and writers for CSV inboxes, Parquet tables, report files and relational databases."""
