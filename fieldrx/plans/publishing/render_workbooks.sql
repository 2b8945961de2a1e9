-- What the own and child sheets of every workbook hold.
SELECT file_name, sheet_no, row_no, last_name, address1, zip, npi, region_rank, focus_trx
FROM ${sheet_sources} JOIN ${writer_sheet_rows} USING (area_level, area_name)
