-- Each id's focus activity in the last 13 weeks.
WITH weeks AS (
    SELECT rel_id, week_ending, sum(trx) AS trx, sum(nrx) AS nrx
    FROM ${market_facts}
    WHERE product = 'RA1' AND rel_id IS NOT NULL
      AND rx_date BETWEEN DATE '2024-03-16' AND DATE '2024-06-14'
    GROUP BY ALL
)
SELECT rel_id, sum(w.trx)::DOUBLE AS trx, sum(nrx)::DOUBLE AS nrx,
       min(week_ending) FILTER (w.trx > 0) AS first_week,
       max(week_ending) FILTER (w.trx > 0) AS last_week,
       zip AS zip_code, territory, district,
       coalesce(sum(w.trx) FILTER (week_ending = DATE '2024-06-14'), 0)::DOUBLE AS trx_this_week
FROM weeks w
LEFT JOIN prescribers USING (rel_id)
LEFT JOIN zip_alignment_pcp USING (zip)
GROUP BY rel_id, zip, territory, district
