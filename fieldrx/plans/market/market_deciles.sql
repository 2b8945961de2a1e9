-- Each writer's volume decile per product class, in whole thousandths of a prescription.
WITH writers AS (
    SELECT rel_id,
           CASE product[:2] WHEN 'RA' THEN 'rapid' WHEN 'LA' THEN 'long' WHEN 'OR' THEN 'oral'
                            ELSE 'cgm' END AS product_class,
           (sum(trx) * 1000)::HUGEINT AS units
    FROM rx_facts
    WHERE regexp_full_match(product, 'RA[1-6]|LA[1-3]|OR[1-4]|CG[12]') AND rel_id IS NOT NULL
      AND rx_date BETWEEN DATE '2023-06-17' AND DATE '2024-06-14'
    GROUP BY 1, 2
    HAVING sum(trx) > 0
)
SELECT rel_id, product_class, units / 1000 AS trx,
       (10 - 10 * coalesce(sum(units) OVER greater, 0) // sum(units) OVER whole)::INTEGER AS decile
FROM writers
WINDOW whole AS (PARTITION BY product_class),
       greater AS (PARTITION BY product_class ORDER BY units DESC
                   GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
