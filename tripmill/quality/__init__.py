"""Data quality checks, schema contracts and audits of the raw trips."""
