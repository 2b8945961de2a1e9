-- The calls of a visit other than its first.
WITH steps AS (
    SELECT call_id, account_id, rep_id, call_date_time AS t,
           t - lag(t) OVER (PARTITION BY account_id, rep_id ORDER BY t, call_id) AS gap
    FROM call_log WHERE account_id IS NOT NULL AND rep_id IS NOT NULL AND t IS NOT NULL
), visits AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECOND)
                  OVER (PARTITION BY account_id, rep_id ORDER BY t, call_id) AS visit_no
    FROM steps
)
SELECT call_id, first_value(call_id) OVER visit AS kept_call_id,
       date_sub('second', min(t) OVER visit, t) AS seconds_after, count(*) OVER visit AS visit_size
FROM visits
WINDOW visit AS (PARTITION BY account_id, rep_id, visit_no ORDER BY t, call_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY call_id <> kept_call_id
