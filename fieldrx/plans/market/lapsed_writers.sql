-- The unflagged prescribers who were active earlier in the year but not in its last 13 weeks.
WITH weeks AS ${focus_weeks}, earlier AS (
    SELECT * FROM weeks WHERE week_ending BETWEEN DATE '2023-06-17' AND DATE '2024-03-15'
), streaks AS (
    SELECT rel_id, count(*) AS n, max(week_ending) AS last_week
    FROM (SELECT *, row_number() OVER (PARTITION BY rel_id ORDER BY week_ending) AS place
          FROM earlier WHERE trx > 0)
    GROUP BY rel_id, week_ending - 7 * place::INTEGER
)
SELECT p.rel_id, p.territory,
       (SELECT sum(trx) FROM earlier e WHERE e.rel_id = p.rel_id)::DOUBLE AS prior_trx,
       sum(n)::BIGINT AS active_weeks, max(n) AS longest_streak, max(last_week) AS last_active_week,
       (SELECT max(call_date_time) FROM call_log
        WHERE account_id = p.rel_id AND call_date_time::DATE <= DATE '2024-06-14') AS last_call
FROM ${placed_prescribers} p JOIN streaks s ON s.rel_id = p.rel_id
WHERE pdrp_indicator IS NULL AND p.rel_id NOT IN (
    SELECT rel_id FROM weeks
    WHERE trx > 0 AND week_ending BETWEEN DATE '2024-03-16' AND DATE '2024-06-14'
)
GROUP BY p.rel_id, p.territory
