-- The year's market volume placed by the ZIP of its own day and by that of the data date.
WITH placings AS (
    SELECT *, unnest([true, false]) AS is_dated, unnest([rx_date, DATE '2024-06-14']) AS placed_on
    FROM ${market_facts} WHERE rx_date BETWEEN DATE '2023-06-17' AND DATE '2024-06-14'
)
SELECT coalesce(terr_number, '0') AS terr_number, product,
       sum(if(is_dated, trx, 0))::DOUBLE AS dated_trx,
       sum(if(is_dated, 0, trx))::DOUBLE AS current_trx
FROM placings f
LEFT JOIN ${prescriber_history} h ON h.rel_id = f.rel_id
    AND placed_on >= coalesce(valid_from, DATE '-infinity')
    AND placed_on < coalesce(valid_to, DATE 'infinity')
LEFT JOIN zip_alignment z ON z.zip = h.zip
GROUP BY 1, 2
