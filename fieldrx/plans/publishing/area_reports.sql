-- What the report folder holds after one week has been published.
SELECT * FROM ${writer_sheet_rows}
