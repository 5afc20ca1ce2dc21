"""Tripmill: ingestion, warehousing, reporting and streaming of taxi trip records on Spark."""

__version__ = "0.1.0"
