-- The rows of the writer sheets at all three levels.
SELECT 'region' AS area_level, region AS area_name, * FROM ${region_report}
UNION ALL
SELECT 'district', district, * FROM ${district_report}
UNION ALL
SELECT 'territory', territory, * FROM ${territory_report}
