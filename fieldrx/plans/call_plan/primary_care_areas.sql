-- The named districts and territories of the primary-care map.
SELECT 'district' AS area_level, district AS area_name, dist_number AS area_code
FROM zip_alignment_pcp WHERE district <> ''
UNION
SELECT 'territory', territory, terr_number FROM zip_alignment_pcp WHERE territory <> ''
