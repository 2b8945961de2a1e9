-- The area whose rows each own and child sheet of a workbook shows.
WITH sheets AS (
    SELECT *, row_number() OVER (
               PARTITION BY area_level, parent_name, area_name, area_code, sheet_kind
               ORDER BY sheet_no
           ) AS place
    FROM ${workbook_sheets}
)
SELECT file_name, sheet_no, area_level, area_name FROM sheets WHERE sheet_kind = 'own'
UNION
SELECT file_name, sheet_no, child.area_level, child.area_name
FROM sheets s
JOIN ${area_hierarchy} child ON child.parent_name = s.area_name AND child.area_no = s.place
 AND child.area_level = if(s.area_level = 'region', 'district', 'territory')
WHERE sheet_kind = 'child'
