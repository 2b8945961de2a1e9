-- Each territory week's market volume against the median of the 13 weeks before.
WITH totals AS (
    SELECT terr_number, week_ending, sum(trx) AS trx
    FROM ${market_facts} JOIN ${placed_prescribers} USING (rel_id) GROUP BY ALL
), series AS (
    SELECT terr_number, week_ending, coalesce(trx, 0) AS trx
    FROM (
        SELECT DISTINCT terr_number, DATE '2024-06-14' - 7 * back::INTEGER AS week_ending
        FROM totals, range(65) weeks(back)
        WHERE totals.week_ending BETWEEN DATE '2023-06-17' AND DATE '2024-06-14'
    )
    LEFT JOIN totals USING (terr_number, week_ending)
), history AS (
    SELECT s.*, h.trx AS earlier,
           median(h.trx) OVER (PARTITION BY s.terr_number, s.week_ending) AS baseline
    FROM series s
    JOIN series h
        ON h.terr_number = s.terr_number AND s.week_ending - h.week_ending BETWEEN 7 AND 91
    WHERE s.week_ending >= DATE '2023-06-17'
), norms AS (
    SELECT terr_number, week_ending, trx, baseline, median(abs(earlier - baseline)) AS spread
    FROM history GROUP BY ALL
)
SELECT terr_number, week_ending, n.trx::DOUBLE AS trx, n.baseline::DOUBLE AS baseline,
       n.spread::DOUBLE AS spread,
       CASE WHEN n.spread > 0 AND n.trx - n.baseline > 5 * n.spread THEN 'high'
            WHEN n.spread > 0 AND n.baseline - n.trx > 5 * n.spread THEN 'low'
            ELSE 'none' END AS alert
FROM norms n
