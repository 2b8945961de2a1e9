-- Writers per region by their trend a quarter ago and their trend now.
WITH sums AS (
    SELECT rel_id, as_of,
           sum(if(as_of - rx_date BETWEEN 0 AND 90, trx, 0)) AS c,
           sum(if(as_of - rx_date BETWEEN 91 AND 363, trx, 0)) AS p
    FROM ${market_facts}, unnest([DATE '2024-03-15', DATE '2024-06-14']) days(as_of)
    WHERE product = 'RA1' AND rx_date BETWEEN DATE '2023-03-18' AND DATE '2024-06-14'
    GROUP BY rel_id, as_of
), trends AS (
    SELECT *, CASE WHEN c = 0 THEN 'Gone' WHEN 300 * c >= 103 * p THEN 'Growing'
                   WHEN 300 * c <= 97 * p THEN 'Declining' ELSE 'Flat' END AS trend
    FROM sums
)
SELECT region, a.trend AS trend_before, b.trend AS trend_now, count(*) AS prescriber_count,
       sum(b.c - a.c)::DOUBLE AS trx_change
FROM ${placed_prescribers} JOIN trends a USING (rel_id) JOIN trends b USING (rel_id)
WHERE a.as_of < b.as_of
GROUP BY ALL
