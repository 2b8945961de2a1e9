-- The year's focus volume by region and by what the region reports do with it.
SELECT coalesce(p.region, '*Unassigned') AS region,
       CASE WHEN t.rel_id IS NULL THEN 'no_id'
            WHEN p.rel_id IS NULL THEN 'not_in_master'
            WHEN p.region = '*Unassigned' THEN 'unassigned'
            WHEN trx <= 0 THEN 'no_volume'
            WHEN p.pdrp_indicator IS NULL THEN 'visible'
            WHEN p.pdrp_indicator <> 'Y' THEN 'other_flag'
            WHEN trx > 52 OR territory_rank <= 10 THEN 'masked'
            ELSE 'restricted_unlisted' END AS outcome,
       count(*) AS prescriber_count, sum(trx)::DOUBLE AS focus_trx
FROM (
    SELECT rel_id, sum(trx) AS trx FROM ${market_facts}
    WHERE product = 'RA1' AND rx_date BETWEEN DATE '2023-06-17' AND DATE '2024-06-14'
    GROUP BY rel_id
) t
LEFT JOIN ${placed_prescribers} p ON p.rel_id = t.rel_id
LEFT JOIN ${ranked_detail} d ON d.rel_id = t.rel_id
GROUP BY 1, 2
