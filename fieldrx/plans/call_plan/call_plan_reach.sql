-- Called and writing targets per territory and tier.
SELECT coalesce(nullif(terr_number, ''), '0') AS terr_number, coalesce(tier, 0) AS tier,
       count(*) AS targets, coalesce(sum(c.calls), 0)::BIGINT AS calls, count(c.calls) AS reached,
       count(c.calls) / count(*) AS reach, avg(c.calls) AS frequency,
       count(*) FILTER (focus_quarter > 0) AS writers,
       count(c.calls) FILTER (focus_quarter > 0) AS reached_writers
FROM call_plan
LEFT JOIN ${call_counts} c USING (rel_id)
LEFT JOIN ${yearly_volumes} USING (rel_id)
GROUP BY 1, 2
