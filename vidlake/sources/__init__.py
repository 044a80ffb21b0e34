"""Readers and writers for landed files and Parquet tables."""
