"""Readers and writers: Parquet tables, delimited text, CSV, JSON and JDBC."""
