-- Every prescriber with their plan entry, rank, volumes and calls.
SELECT rel_id, p.last_name, p.specialty, p.pdrp_indicator,
       plan.rel_id IS NOT NULL AS in_call_plan, plan.decile,
       d.territory, d.territory_rank, d.trend, d.focus_trx, d.market_trx, c.calls, c.last_call,
       r.trx AS quarter_trx, r.last_week AS last_rx_week
FROM prescribers p
LEFT JOIN call_plan plan USING (rel_id)
LEFT JOIN ${ranked_detail} d USING (rel_id)
LEFT JOIN ${call_counts} c USING (rel_id)
LEFT JOIN ${recent_rx_summary} r USING (rel_id)
