-- The wording of every area's message, before it is addressed.
SELECT area_level, parent_name, area_name, area_code, area_no,
       'reports@example.com' AS sender,
       upper(area_level[1]) || area_level[2:] || ' ' || area_name
           || ' Writers for Week Ending 2024-06-14' AS subject,
       replace(replace(replace(body, '{' || area_level || '}', area_name),
                       '{data_week}', '2024-06-14'), chr(10), '') AS body,
       'text/html' AS content_type,
       file_name AS attachment
FROM ${workbook_areas}
LEFT JOIN report_templates ON template_name = area_level
