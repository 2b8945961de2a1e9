-- Each product week's volume by the number of weeks that it arrived late.
WITH arrivals AS (
    SELECT product, week_ending,
           greatest(floor((loaded_at::DATE - week_ending) / 7), 0)::INTEGER AS lag_weeks,
           count(*) AS fact_rows, sum(trx) AS amount
    FROM ${market_facts} WHERE rx_date IS NOT NULL GROUP BY ALL
)
SELECT product, week_ending, lag_weeks, fact_rows, amount::DOUBLE AS trx,
       (sum(amount) OVER (PARTITION BY product, week_ending ORDER BY lag_weeks))::DOUBLE
           AS known_trx,
       known_trx / nullif(sum(amount) OVER (PARTITION BY product, week_ending), 0) AS completeness
FROM arrivals
