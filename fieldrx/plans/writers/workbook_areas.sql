-- The reported areas with the names of their workbook and of their own sheet.
WITH named AS (
    SELECT *,
           CASE area_level WHEN 'region' THEN 'region' WHEN 'district' THEN 'District'
               ELSE 'Territory' END AS title,
           replace(if(area_level = 'territory', parent_name || '-', '') || area_name, '/', '-') AS stem
    FROM ${area_hierarchy}
)
SELECT area_level, parent_name, area_name, area_code, area_no,
       'Writers ' || title || ' '
           || concat_ws('_', '2024-06-14',
                        nullif(dense_rank() OVER (PARTITION BY title, stem ORDER BY area_name), 1))
           || ' ' || stem || '.xlsx' AS file_name,
       CASE WHEN area_level = 'district' THEN 'District ' ELSE '' END
           || replace(area_name, '/', '-') AS sheet_name
FROM named
