"""Ingestion jobs and reports on the raw source data."""
