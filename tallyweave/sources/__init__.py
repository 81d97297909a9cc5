"""Readers and writers for text files, Parquet tables and stored job state."""
