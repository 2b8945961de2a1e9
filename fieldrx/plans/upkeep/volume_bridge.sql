-- What moved each territory's 52-week focus volume in the last three closes, straight from the facts.
WITH dated AS (
    SELECT data_week, rel_id, focus, (data_week - week_ending) // 7 AS age,
           loaded_at < data_week - 1 AS was_known
    FROM (SELECT DATE '2024-06-14' - 7 * back::INTEGER AS data_week FROM range(3) t(back))
    JOIN ${market_facts} ON loaded_at < data_week + 6 AND rx_date <= data_week
    WHERE rel_id IS NOT NULL
), amounts AS (
    SELECT data_week, coalesce(region, '*Unassigned') AS region,
           coalesce(district, '*Unassigned') AS district,
           coalesce(territory, '*Unassigned') AS territory,
           sum(if(was_known AND age BETWEEN 1 AND 52, focus, 0)) AS opening_trx,
           sum(if(age = 0, focus, 0)) AS entered_trx,
           sum(if(NOT was_known AND age BETWEEN 1 AND 51, greatest(focus, 0), 0)) AS late_trx,
           sum(if(NOT was_known AND age BETWEEN 1 AND 51, least(focus, 0), 0)) AS reversed_trx,
           sum(if(was_known AND age = 52, -focus, 0)) AS expired_trx,
           sum(if(age < 52, focus, 0)) AS closing_trx
    FROM dated LEFT JOIN ${placed_prescribers} USING (rel_id)
    GROUP BY ALL
)
SELECT data_week, region, district, territory, COLUMNS('.*_trx')::DOUBLE AS '\0',
       0::DOUBLE AS unexplained_trx
FROM amounts
WHERE [opening_trx, entered_trx, late_trx, reversed_trx, expired_trx] <> [0, 0, 0, 0, 0]
