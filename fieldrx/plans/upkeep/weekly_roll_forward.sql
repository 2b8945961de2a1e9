-- The last four weeks, each worked out afresh from the facts loaded by the Wednesday after it.
WITH known AS (
    SELECT data_week, f.*, (data_week - week_ending) // 7 AS age
    FROM (SELECT DATE '2024-06-14' - 7 * back::INTEGER AS data_week FROM range(4) t(back))
    JOIN ${market_facts} f ON loaded_at < data_week + 6 AND rx_date <= data_week
), volumes AS (
    SELECT data_week, rel_id, sum(focus) AS focus_year, sum(trx) AS market_year,
           sum(if(age < 13, focus, 0)) AS focus_quarter,
           sum(if(age < 13, trx, 0)) AS market_quarter,
           sum(if(age = 0, focus, 0)) AS focus_week,
           sum(if(last_day(rx_date) = last_day(data_week), focus, 0)) AS focus_month
    FROM known WHERE age < 52 GROUP BY data_week, rel_id
), starts AS (
    SELECT data_week, rel_id, max(age) AS oldest
    FROM (SELECT data_week, rel_id, age FROM known GROUP BY ALL HAVING sum(focus) >= 1)
    WHERE age < 104 GROUP BY ALL
)
SELECT data_week, rel_id, region, district, territory,
       rank() OVER (PARTITION BY data_week, region ORDER BY focus_year DESC) AS region_rank,
       rank() OVER (PARTITION BY data_week, region, district ORDER BY focus_year DESC)
           AS district_rank,
       rank() OVER (PARTITION BY data_week, region, district, territory ORDER BY focus_year DESC)
           AS territory_rank,
       focus_year::DOUBLE / nullif(market_year, 0)::DOUBLE AS share,
       CASE WHEN focus_quarter = 0 THEN 'Gone'
            WHEN 300 * focus_quarter >= 103 * (focus_year - focus_quarter) THEN 'Growing'
            WHEN 300 * focus_quarter <= 97 * (focus_year - focus_quarter) THEN 'Declining'
            ELSE 'Flat' END AS trend,
       CASE WHEN market_quarter = 0 THEN 'Gone'
            WHEN 300 * market_quarter >= 103 * (market_year - market_quarter) THEN 'Growing'
            WHEN 300 * market_quarter <= 97 * (market_year - market_quarter) THEN 'Declining'
            ELSE 'Flat' END AS market_trend,
       focus_week::DOUBLE AS focus_trx_this_week, focus_month::DOUBLE AS focus_trx_this_month,
       focus_year::DOUBLE AS focus_trx, market_year::DOUBLE AS market_trx,
       coalesce(oldest = 0, false) AS is_new
FROM volumes
JOIN ${placed_prescribers} USING (rel_id)
LEFT JOIN starts USING (data_week, rel_id)
