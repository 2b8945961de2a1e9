-- The difference between the trial's arms, plain and adjusted for the year before.
WITH counted AS (
    SELECT rel_id, extra_call, focus_trx::DOUBLE AS y FROM call_trial
    WHERE extra_call IS NOT NULL AND focus_trx IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rel_id ORDER BY enrolment_id) = 1
), enrolled AS (
    SELECT extra_call, y, coalesce(focus_trx, 0)::DOUBLE AS v,
           ['all', coalesce(specialty, 'unknown'), region] AS names
    FROM counted
    JOIN ${placed_prescribers} USING (rel_id)
    LEFT JOIN ${yearly_volumes} USING (rel_id)
), arms AS (
    SELECT breakdown, group_name, extra_call, count(*) AS n,
           if(extra_call, 1, -1) * avg(y) AS mean, var_samp(y) / n AS error,
           if(extra_call, 1, -1) * avg(y - b * v) AS adjusted_mean,
           var_samp(y - b * v) / n AS adjusted_error
    FROM (SELECT *, unnest(['all', 'specialty', 'region']) AS breakdown, unnest(names) AS group_name
          FROM enrolled),
         (SELECT if(min(v) < max(v), regr_slope(y, v), 0) AS b FROM enrolled)
    GROUP BY breakdown, group_name, extra_call
)
SELECT breakdown, group_name, sum(if(extra_call, n, 0))::BIGINT AS called,
       sum(if(extra_call, 0, n))::BIGINT AS controls,
       if(least(called, controls) > 1, sum(mean), NULL) AS effect,
       if(least(called, controls) > 1, sqrt(sum(error)), NULL) AS std_error,
       if(least(called, controls) > 1, sum(adjusted_mean), NULL) AS adjusted_effect,
       if(least(called, controls) > 1, sqrt(sum(adjusted_error)), NULL) AS adjusted_std_error
FROM arms
GROUP BY breakdown, group_name
