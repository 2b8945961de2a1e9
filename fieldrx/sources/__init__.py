"""Readers for Parquet tables, databases, vendor deliveries, workbooks and templates."""
