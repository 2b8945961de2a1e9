-- The sheets of every workbook, in order, with their row counts.
WITH areas AS ${workbook_areas}, own AS (
    SELECT areas.*, coalesce(listed.n, 0) AS row_count
    FROM areas
    LEFT JOIN (SELECT area_level, area_name, count(*) AS n FROM ${writer_sheet_rows} GROUP BY ALL)
        listed USING (area_level, area_name)
), sheets AS (
    SELECT area_level, parent_name, area_name, area_code, file_name,
           -1 AS place, sheet_name, 'own' AS sheet_kind, row_count
    FROM own
    UNION ALL
    SELECT area_level, parent_name, area_name, area_code, file_name,
           0, 'New This Week', 'new', count(*)
    FROM areas JOIN ${new_this_week_report} USING (area_level, area_name)
    GROUP BY area_level, parent_name, area_name, area_code, file_name
    UNION ALL
    SELECT a.area_level, a.parent_name, a.area_name, a.area_code, a.file_name,
           child.area_no, child.sheet_name, 'child', child.row_count
    FROM areas a
    JOIN own child ON child.parent_name = a.area_name AND child.area_level =
        CASE a.area_level WHEN 'region' THEN 'district' WHEN 'district' THEN 'territory' END
)
SELECT area_level, parent_name, area_name, area_code,
       row_number() OVER (
           PARTITION BY area_level, parent_name, area_name, area_code ORDER BY place
       ) AS sheet_no,
       file_name, sheet_name, sheet_kind, row_count
FROM sheets
