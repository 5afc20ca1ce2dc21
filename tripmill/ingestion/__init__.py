"""Ingestion jobs that load source files and API responses into typed tables."""
