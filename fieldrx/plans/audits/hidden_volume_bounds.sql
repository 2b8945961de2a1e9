-- The bounds on the masked ones of the prescribers in "listed", by trying a volume at the top of
-- every stretch between two volumes that the region shows or that a listing rule names.
WITH masked AS (
    FROM listed WHERE pdrp_indicator = 'Y'
), visible AS (
    FROM listed WHERE pdrp_indicator IS NULL
), steps AS (
    SELECT area, focus_trx, min(place) AS place, count(*) AS members
    FROM (
        SELECT unnest([[region], [region, district], [region, district, territory]]) AS area,
               unnest([region_rank, district_rank, territory_rank]) AS place, focus_trx
        FROM visible
    )
    GROUP BY ALL
), stretches AS (
    SELECT region, x, lag(x) OVER (PARTITION BY region ORDER BY x) AS bottom
    FROM (
        SELECT region, focus_trx AS x FROM visible
        UNION
        SELECT region, unnest([0, 52, 'inf'::DOUBLE]) FROM masked
    )
), trials AS (
    SELECT *, unnest([[region], [region, district], [region, district, territory]]) AS area
    FROM (SELECT DISTINCT region, district, territory FROM masked) JOIN stretches USING (region)
), fitting AS (
    SELECT region, district, territory, bottom, x
    FROM trials t
    ASOF LEFT JOIN steps below ON below.area = t.area AND t.x > below.focus_trx
    ASOF LEFT JOIN steps above ON above.area = t.area AND t.x <= above.focus_trx
    GROUP BY ALL
    HAVING bool_and(below.place IS NULL OR below.place > coalesce(above.place + above.members, 1))
), runners_up AS (
    SELECT region, district, territory, max(focus_trx) AS runner_up
    FROM visible WHERE territory_rank > 10 GROUP BY ALL
)
SELECT rel_id, region, district, territory,
       if(count(bottom) = count(*), min(bottom), NULL) AS lower_trx,
       nullif(max(x), 'inf'::DOUBLE) AS upper_trx
FROM masked
JOIN fitting USING (region, district, territory)
LEFT JOIN runners_up USING (region, district, territory)
WHERE (x > 52 OR runner_up IS NULL OR x > runner_up) AND (x > 0 OR NOT is_active)
GROUP BY rel_id, region, district, territory
