-- The call-plan list per district and territory, in the national order.
SELECT area_level, rel_id, area_name,
       1 + row_number() OVER (PARTITION BY area_level, area_name ORDER BY r.row_no) AS row_no,
       r.* EXCLUDE (area_level, rel_id, area_name, row_no)
FROM (
    SELECT *, unnest(['district', 'territory']) AS area_level,
           unnest([district, territory]) AS area_name
    FROM ${call_plan_report}
) r
SEMI JOIN ${primary_care_areas} USING (area_level, area_name)
