-- Each id's exact totals over the 52 weeks, their last 13 and the data week.
SELECT rel_id,
       sum(focus) AS focus_trx,
       sum(trx) AS market_trx,
       sum(CASE WHEN rx_date >= DATE '2024-03-16' THEN focus ELSE 0 END) AS focus_quarter,
       sum(CASE WHEN rx_date >= DATE '2024-03-16' THEN trx ELSE 0 END) AS market_quarter,
       sum(CASE WHEN rx_date >= DATE '2024-06-08' THEN focus ELSE 0 END) AS focus_trx_this_week
FROM ${market_facts}
WHERE rx_date BETWEEN DATE '2023-06-17' AND DATE '2024-06-14' AND rel_id IS NOT NULL
GROUP BY rel_id
