-- The writer lists of all levels, in which only the visible prescribers are ranked or have figures.
WITH visible AS (
    SELECT rel_id,
           rank() OVER (PARTITION BY region ORDER BY focus_trx DESC) AS region_rank,
           rank() OVER (PARTITION BY region, district ORDER BY focus_trx DESC) AS district_rank,
           rank() OVER (
               PARTITION BY region, district, territory ORDER BY focus_trx DESC
           ) AS territory_rank,
           share, trend, market_trend, focus_trx, market_trx
    FROM ${ranked_detail}
    WHERE pdrp_indicator IS NULL
), offered AS (
    SELECT unnest(['region', 'district', 'territory']) AS area_level,
           unnest([region, district, territory]) AS area_name,
           unnest([is_active, is_active, coalesce(v.territory_rank < 10000, is_ranked)]) AS is_listed,
           w.rel_id, last_name, pdrp_indicator, v.* EXCLUDE (rel_id)
    FROM ${nameable_writers} w
    LEFT JOIN visible v ON v.rel_id = w.rel_id
)
SELECT area_level, area_name, rel_id,
       1 + row_number() OVER (
           PARTITION BY area_level, area_name
           ORDER BY region_rank NULLS LAST, last_name NULLS FIRST, rel_id
       ) AS row_no,
       * EXCLUDE (area_level, area_name, rel_id, is_listed, last_name)
FROM offered SEMI JOIN ${area_hierarchy} USING (area_level, area_name)
WHERE is_listed
