-- The facts of the market basket, each with the Friday that ends its week.
SELECT rel_id, product, rx_date, loaded_at,
       coalesce(trx, 0) AS trx,
       coalesce(nrx, 0) AS nrx,
       CASE WHEN product = 'RA1' THEN coalesce(trx, 0) ELSE 0 END AS focus,
       rx_date + CAST((12 - isodow(rx_date)) % 7 AS INTEGER) AS week_ending
FROM rx_facts
WHERE product IN ('RA1', 'RA2', 'RA3', 'RA4', 'RA5', 'RA6')
