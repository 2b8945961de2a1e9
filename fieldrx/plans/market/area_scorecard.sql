-- Totals of the ranked prescribers at every level of the hierarchy.
WITH totals AS (
    SELECT region, district, territory, count(*) AS prescriber_count,
           count(*) FILTER (focus_trx > 0) AS writers, coalesce(sum(focus_trx), 0) AS focus,
           coalesce(sum(market_trx), 0) AS market, coalesce(sum(focus_quarter), 0) AS recent,
           coalesce(sum(calls), 0)::BIGINT AS calls
    FROM ${placed_prescribers}
    JOIN ${yearly_volumes} USING (rel_id)
    LEFT JOIN ${call_counts} USING (rel_id)
    GROUP BY ROLLUP (region, district, territory)
)
SELECT CASE WHEN t.region IS NULL THEN 'national' WHEN t.district IS NULL THEN 'region'
            WHEN t.territory IS NULL THEN 'district' ELSE 'territory' END AS area_level,
       coalesce(region, 'ALL') AS region, coalesce(district, 'ALL') AS district,
       coalesce(territory, 'ALL') AS territory, prescriber_count, writers,
       focus::DOUBLE AS focus_trx, market::DOUBLE AS market_trx,
       focus::DOUBLE / nullif(market, 0) AS share,
       CASE WHEN recent = 0 THEN 'Gone'
            WHEN 300 * recent >= 103 * (focus - recent) THEN 'Growing'
            WHEN 300 * recent <= 97 * (focus - recent) THEN 'Declining'
            ELSE 'Flat' END AS trend,
       calls
FROM totals t
