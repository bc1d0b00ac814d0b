"""Ingest raw data into typed tables and quarantine invalid records."""
