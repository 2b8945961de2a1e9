"""Writers for Parquet tables, keyed tables, workbooks and CSV files."""
