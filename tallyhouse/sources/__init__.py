"""Readers and writers for text, CSV, Parquet tables and relational databases."""
