"""Readers and writers: CSV, databases, nightly files and the Parquet lake."""
