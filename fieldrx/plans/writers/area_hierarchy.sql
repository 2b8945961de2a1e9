-- The areas that get a writer workbook.
WITH district_zips AS (
    SELECT * FROM zip_alignment WHERE region <> '*Unassigned' AND district <> '*Unassigned'
), area_zips AS (
    SELECT 'region' AS area_level, 'National' AS parent_name, region AS area_name,
           reg_number AS area_code, zip
    FROM zip_alignment WHERE region <> '*Unassigned'
    UNION ALL
    SELECT 'district', region, district, dist_number, zip FROM district_zips
    UNION ALL
    SELECT 'territory', district, territory, terr_number, zip
    FROM zip_alignment
    WHERE territory IS NOT NULL AND district IN (SELECT district FROM district_zips)
)
SELECT area_level, parent_name, area_name, area_code,
       row_number() OVER (
           PARTITION BY area_level, parent_name ORDER BY area_name, area_code NULLS FIRST
       ) AS area_no,
       count(DISTINCT zip) AS zip_count,
       count(rel_id) AS prescriber_count
FROM area_zips
LEFT JOIN prescribers USING (zip)
GROUP BY area_level, parent_name, area_name, area_code
