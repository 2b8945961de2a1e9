-- Each id's focus volume per week, and whether it makes the id a new writer.
WITH weeks AS (
    SELECT rel_id, week_ending, sum(trx) AS trx FROM ${market_facts}
    WHERE product = 'RA1' AND rel_id IS NOT NULL AND rx_date IS NOT NULL GROUP BY ALL
)
SELECT *, trx >= 1 AND NOT EXISTS (
           SELECT 1 FROM weeks e
           WHERE e.rel_id = w.rel_id AND e.trx >= 1
             AND w.week_ending - e.week_ending BETWEEN 7 AND 7 * 103
       ) AS is_new
FROM weeks w
