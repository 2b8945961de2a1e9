-- Each territory's 25 biggest rival writers who are neither planned nor called.
SELECT rel_id, terr_number,
       row_number() OVER (PARTITION BY terr_number ORDER BY market_trx - v.focus_trx DESC, rel_id)
           AS priority,
       (market_trx - v.focus_trx)::DOUBLE AS rival_trx, v.focus_trx::DOUBLE AS focus_trx
FROM ${placed_prescribers}
JOIN ${yearly_volumes} v USING (rel_id)
ANTI JOIN call_plan USING (rel_id)
ANTI JOIN ${call_counts} USING (rel_id)
WHERE pdrp_indicator IS NULL AND market_trx > v.focus_trx
QUALIFY priority <= 25
