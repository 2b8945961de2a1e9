-- The topics presented per territory and month.
WITH mentions AS (
    SELECT call_id, account_id, coalesce(territory, '0') AS territory,
           strftime(call_date_time, '%Y%m') AS call_month, unnest(range(1, 11)) AS place,
           lower(trim(unnest([detail_1, detail_2, detail_3, detail_4, detail_5, detail_6,
                              detail_7, detail_8, detail_9, detail_10]), ' ')) AS topic
    FROM call_log WHERE call_date_time IS NOT NULL
)
SELECT territory, call_month, topic, count(*) AS calls, count(*) FILTER (place = 1) AS lead_calls,
       count(DISTINCT account_id) AS accounts, avg(place) AS mean_position
FROM (SELECT * EXCLUDE (place), min(place) AS place FROM mentions WHERE topic <> '' GROUP BY ALL)
GROUP BY ALL
