"""Data ingestion and table maintenance jobs."""
