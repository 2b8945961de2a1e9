-- Each area's writers of the retired product in the data week.
WITH retired AS (
    SELECT rel_id, sum(trx) AS trx FROM rx_facts
    WHERE product = 'OLD1' AND rx_date BETWEEN DATE '2024-06-08' AND DATE '2024-06-14'
    GROUP BY rel_id HAVING sum(trx) > 0
)
SELECT area_level, rel_id, area_name, last_name, first_name, pdrp_indicator,
       CASE WHEN pdrp_indicator IS DISTINCT FROM 'Y' THEN trx::DOUBLE END AS retired_trx
FROM (
    SELECT *, unnest(['region', 'district', 'territory']) AS area_level,
           unnest([region, district, territory]) AS area_name
    FROM ${placed_prescribers} JOIN retired USING (rel_id)
)
SEMI JOIN ${area_hierarchy} USING (area_level, area_name)
