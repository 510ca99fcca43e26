"""Ingestion of raw logs into typed tables, data quality checks, and downstream daily jobs."""
