-- Every data row of every writer workbook, as text.
SELECT file_name, r::VARCHAR AS content
FROM ${sheet_sources} JOIN ${writer_sheet_rows} r USING (area_level, area_name)
UNION
SELECT file_name, r::VARCHAR
FROM ${workbook_areas} JOIN ${new_this_week_report} r USING (area_level, area_name)
