-- The 52-week focus volume and territory rank on each of the last 13 Fridays.
WITH ranks AS (
    SELECT data_week, rel_id, region, district, territory, sum(trx)::DOUBLE AS focus_trx,
           rank() OVER (PARTITION BY data_week, region, district, territory ORDER BY sum(trx) DESC)
               AS territory_rank
    FROM (SELECT DATE '2024-06-14' - 7 * back::INTEGER AS data_week FROM range(14) weeks(back))
    JOIN ${market_facts} ON rx_date BETWEEN data_week - 363 AND data_week
    JOIN ${placed_prescribers} USING (rel_id)
    WHERE product = 'RA1'
    GROUP BY data_week, rel_id, region, district, territory
    HAVING sum(trx) > 0
)
SELECT r.*, p.territory_rank AS previous_rank
FROM ranks r LEFT JOIN ranks p ON p.rel_id = r.rel_id AND p.data_week = r.data_week - 7
WHERE r.data_week >= DATE '2024-03-22'
