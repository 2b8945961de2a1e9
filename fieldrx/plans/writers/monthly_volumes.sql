-- Each prescriber's focus volume in the twelve report months.
SELECT rel_id,
       sum(CASE WHEN month = '202307' THEN trx ELSE 0 END)::DOUBLE AS focus_202307,
       sum(CASE WHEN month = '202308' THEN trx ELSE 0 END)::DOUBLE AS focus_202308,
       sum(CASE WHEN month = '202309' THEN trx ELSE 0 END)::DOUBLE AS focus_202309,
       sum(CASE WHEN month = '202310' THEN trx ELSE 0 END)::DOUBLE AS focus_202310,
       sum(CASE WHEN month = '202311' THEN trx ELSE 0 END)::DOUBLE AS focus_202311,
       sum(CASE WHEN month = '202312' THEN trx ELSE 0 END)::DOUBLE AS focus_202312,
       sum(CASE WHEN month = '202401' THEN trx ELSE 0 END)::DOUBLE AS focus_202401,
       sum(CASE WHEN month = '202402' THEN trx ELSE 0 END)::DOUBLE AS focus_202402,
       sum(CASE WHEN month = '202403' THEN trx ELSE 0 END)::DOUBLE AS focus_202403,
       sum(CASE WHEN month = '202404' THEN trx ELSE 0 END)::DOUBLE AS focus_202404,
       sum(CASE WHEN month = '202405' THEN trx ELSE 0 END)::DOUBLE AS focus_202405,
       sum(CASE WHEN month = '202406' THEN trx ELSE 0 END)::DOUBLE AS focus_202406
FROM (SELECT *, strftime(rx_date, '%Y%m') AS month FROM ${market_facts})
WHERE product = 'RA1' AND rel_id IS NOT NULL
  AND rx_date BETWEEN DATE '2023-07-01' AND DATE '2024-06-14'
GROUP BY rel_id
