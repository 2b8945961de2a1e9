-- Each market product's volume and share per district and month.
WITH facts AS (
    SELECT coalesce(district, '*Unassigned') AS district, date_trunc('month', rx_date) AS start,
           product, trx
    FROM ${market_facts} LEFT JOIN ${placed_prescribers} USING (rel_id)
    WHERE rx_date <= DATE '2024-06-14'
), shares AS (
    SELECT district, start, code, sum(if(product = code, trx, 0))::DOUBLE AS amount,
           sum(if(product = code, trx, 0))::DOUBLE / nullif(sum(trx), 0) AS share
    FROM facts, unnest(['RA1', 'RA2', 'RA3', 'RA4', 'RA5', 'RA6']) basket(code)
    GROUP BY district, start, code
)
SELECT s.district, strftime(s.start, '%Y%m') AS report_month, s.code AS product, s.amount AS trx,
       s.share, p.share AS previous_share
FROM shares s
LEFT JOIN shares p
    ON p.district = s.district AND p.code = s.code AND p.start = s.start - INTERVAL 1 MONTH
