-- What each of the last 26 weekly cohorts of new writers wrote in every week since.
WITH weeks AS ${focus_weeks}, members AS (
    SELECT rel_id, week_ending AS cohort_week,
           unnest(range((DATE '2024-06-14' - week_ending) // 7 + 1))::INTEGER AS weeks_since
    FROM weeks WHERE is_new AND week_ending BETWEEN DATE '2023-12-22' AND DATE '2024-06-14'
)
SELECT cohort_week, weeks_since, count(*) AS cohort_size,
       count(*) FILTER (w.trx >= 1) AS active_writers, active_writers / cohort_size AS retention,
       coalesce(sum(w.trx), 0)::DOUBLE AS trx
FROM members m
LEFT JOIN weeks w ON w.rel_id = m.rel_id AND w.week_ending = cohort_week + 7 * weeks_since
GROUP BY cohort_week, weeks_since
