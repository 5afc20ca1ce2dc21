"""Readers for the raw dataset, incoming CSV and Parquet files, and JSON APIs."""
