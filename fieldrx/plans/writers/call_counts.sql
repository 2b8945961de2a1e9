-- Each account's calls in the 13 weeks up to the data date.
SELECT account_id AS rel_id, count(*) AS calls, count(DISTINCT rep_id) AS reps,
       min(call_date_time) AS first_call, max(call_date_time) AS last_call
FROM call_log
WHERE account_id IS NOT NULL
  AND call_date_time::DATE BETWEEN DATE '2024-03-16' AND DATE '2024-06-14'
GROUP BY account_id
