-- Each territory's top ten writers of every market product.
SELECT rel_id, product, region, district, territory, pdrp_indicator, amount::DOUBLE AS trx,
       rank() OVER (PARTITION BY product, region, district, territory ORDER BY amount DESC)
           AS writer_rank
FROM (
    SELECT rel_id, product, sum(trx) AS amount FROM ${market_facts}
    WHERE rx_date BETWEEN DATE '2023-06-17' AND DATE '2024-06-14' GROUP BY ALL
)
JOIN ${placed_prescribers} USING (rel_id)
WHERE amount > 0
QUALIFY writer_rank <= 10
