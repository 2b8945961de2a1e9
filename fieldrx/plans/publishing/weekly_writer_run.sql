-- The manifest of the weekly writer job.
WITH workbooks AS (
    SELECT area_level, parent_name, area_name, area_code, file_name, count(*) AS sheet_count,
           coalesce(max(row_count) FILTER (sheet_kind = 'new'), 0) AS new_writer_rows
    FROM ${workbook_sheets} GROUP BY ALL
), listed AS (
    SELECT area_level, area_name, count(*) FILTER (pdrp_indicator IS NULL) AS visible_rows,
           count(*) FILTER (pdrp_indicator = 'Y') AS masked_rows
    FROM ${writer_sheet_rows} GROUP BY ALL
)
SELECT w.area_level, w.parent_name, w.area_name, w.area_code, DATE '2024-06-14' AS data_week,
       file_name, sheet_count, coalesce(visible_rows, 0) AS visible_rows,
       coalesce(masked_rows, 0) AS masked_rows, new_writer_rows, to_address AS recipient
FROM workbooks w
LEFT JOIN listed USING (area_level, area_name)
LEFT JOIN ${writer_outbox} o
    ON o.area_level = w.area_level AND o.parent_name = w.parent_name
   AND o.area_name = w.area_name AND o.area_code IS NOT DISTINCT FROM w.area_code
