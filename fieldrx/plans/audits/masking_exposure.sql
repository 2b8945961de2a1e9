-- How tightly each region's masked volumes are bounded, by the widest rank that the sheets show.
WITH published AS ${listed_prescribers}, bounds AS (
    (WITH listed AS (FROM published)
     SELECT 'region' AS widest_rank, * FROM ${hidden_volume_bounds})
    UNION ALL
    (WITH listed AS (SELECT * REPLACE (NULL AS region_rank) FROM published)
     SELECT 'district', * FROM ${hidden_volume_bounds})
    UNION ALL
    (WITH listed AS (SELECT * REPLACE (NULL AS region_rank, NULL AS district_rank) FROM published)
     SELECT 'territory', * FROM ${hidden_volume_bounds})
), widths AS (
    SELECT *, upper_trx::DECIMAL(18, 3) AS top, top - lower_trx::DECIMAL(18, 3) AS width FROM bounds
)
SELECT widest_rank, region, count(*) AS masked, count(width) AS bracketed,
       count(*) FILTER (width <= 1) AS within_one_script,
       count(*) FILTER (10 * width <= top) AS within_a_tenth
FROM widths
GROUP BY ALL
