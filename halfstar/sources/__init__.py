"""Readers and writers for text exports, Parquet tables and versioned output folders."""
