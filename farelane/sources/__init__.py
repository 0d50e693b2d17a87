"""Readers and writers: landed parquet tables, CSV files, feed lines and JDBC."""
