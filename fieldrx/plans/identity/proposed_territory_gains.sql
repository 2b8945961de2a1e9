-- What each territory would gain if the proposals for unaligned ZIPs were accepted.
SELECT terr_number, count(*) AS prescribers, count(*) FILTER (prefix_length = 5) AS repaired,
       coalesce(sum(1 - accuracy), 0) AS expected_wrong,
       coalesce(sum(focus_trx), 0)::DOUBLE AS focus_trx,
       coalesce(sum(market_trx), 0)::DOUBLE AS market_trx
FROM ${unaligned_zip_proposals}
LEFT JOIN ${yearly_volumes} USING (rel_id)
GROUP BY terr_number
