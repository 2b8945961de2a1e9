-- The multiples of each masked share's numerator, in thousandths, that lie within the rank bounds.
WITH RECURSIVE masked AS (
    SELECT b.*, share, round(1000 * lower_trx) AS low, round(1000 * upper_trx) AS high
    FROM ${masked_volume_bounds} b JOIN ${nameable_writers} USING (rel_id)
), convergents(rel_id, p, q, last_p, last_q, dividend, divisor) AS (
    SELECT rel_id, 1::DOUBLE, 0::DOUBLE, 0::DOUBLE, 1::DOUBLE, abs(share), 1::DOUBLE
    FROM masked WHERE share <> 0
    UNION ALL
    SELECT rel_id, times * p + last_p, times * q + last_q, p, q, divisor, rest
    FROM (
        SELECT *, dividend % divisor AS rest, round((dividend - rest) / divisor) AS times
        FROM convergents WHERE divisor > p / 2 ** 51
    )
), stepped AS (
    SELECT m.*, if(q * abs(low) < 2 ** 49 AND q * abs(high) < 2 ** 49, p, 1) AS step,
           if(share = 0, 0, floor(low / step) + 1) AS least_times,
           if(share = 0, 0, floor(high / step)) AS most_times
    FROM masked m LEFT JOIN convergents c ON c.rel_id = m.rel_id AND divisor <= p / 2 ** 51
)
SELECT rel_id, region, district, territory, share, step / 1000 AS step_trx,
       (most_times - least_times + 1)::BIGINT AS candidates,
       least_times * step / 1000 AS least_trx, most_times * step / 1000 AS greatest_trx
FROM stepped
