"""Ingestion jobs that validate source spreadsheets and load them into typed tables."""
