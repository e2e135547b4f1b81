"""Schemas, readers and writers for CSV, JSON and Parquet data."""
