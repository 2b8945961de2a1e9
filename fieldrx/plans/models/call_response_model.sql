-- Per specialty, the least-squares fit of a quarter's volume to the calls and volume before it.
WITH volumes AS (
    SELECT rel_id,
           sum(focus) FILTER (rx_date BETWEEN DATE '2024-03-16' AND DATE '2024-06-14') AS y,
           sum(focus) FILTER (rx_date BETWEEN DATE '2023-12-16' AND DATE '2024-03-15') AS v
    FROM ${market_facts} GROUP BY rel_id
), calls AS (
    SELECT account_id AS rel_id, count(*) AS c FROM call_log
    WHERE call_date_time::DATE BETWEEN DATE '2023-12-16' AND DATE '2024-03-15' GROUP BY ALL
), moments AS (
    SELECT specialty, count(*) AS observations, avg(c) AS mc, avg(v) AS mv, avg(y) AS my,
           var_pop(c) AS cc, var_pop(v) AS vv, var_pop(y) AS yy,
           covar_pop(c, v) AS cv, covar_pop(c, y) AS cy, covar_pop(v, y) AS vy
    FROM (
        SELECT coalesce(specialty, 'unknown') AS specialty, coalesce(c, 0) AS c,
               coalesce(v, 0)::DOUBLE AS v, coalesce(y, 0)::DOUBLE AS y
        FROM prescribers LEFT JOIN volumes USING (rel_id) LEFT JOIN calls USING (rel_id)
    )
    GROUP BY specialty
), slopes AS (
    SELECT *,
           CASE WHEN observations >= 30 AND yy > 0 AND cc * vv - cv * cv > 1e-12 * cc * vv
                THEN cc * vv - cv * cv END AS determinant,
           (cy * vv - vy * cv) / determinant AS per_call,
           (vy * cc - cy * cv) / determinant AS per_prior_trx
    FROM moments
)
SELECT specialty, observations, my - per_call * mc - per_prior_trx * mv AS intercept, per_call,
       per_prior_trx, (per_call * cy + per_prior_trx * vy) / yy AS r_squared
FROM slopes
