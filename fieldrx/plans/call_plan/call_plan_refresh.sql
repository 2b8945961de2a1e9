-- The plan with current areas and market volumes, and with recent focus writers added.
WITH volumes AS ${yearly_volumes}, targets AS (
    SELECT rel_id, zip, terr, terr_number, district, dist_number, false AS added FROM call_plan
    UNION ALL
    SELECT rel_id, zip, NULL, NULL, NULL, NULL, true
    FROM prescribers JOIN volumes USING (rel_id)
    WHERE focus_quarter > 0 AND rel_id NOT IN (SELECT rel_id FROM call_plan)
)
SELECT rel_id, t.zip,
       if(z.zip IS NULL, t.terr, z.territory) AS terr,
       if(z.zip IS NULL, t.terr_number, z.terr_number) AS terr_number,
       if(z.zip IS NULL, t.district, z.district) AS district,
       if(z.zip IS NULL, t.dist_number, z.dist_number) AS dist_number,
       coalesce(market_trx, 0)::DOUBLE AS mkt_trx,
       CASE WHEN added THEN 'added'
            WHEN z.zip IS NULL THEN 'kept'
            WHEN t.terr IS DISTINCT FROM z.territory
              OR t.terr_number IS DISTINCT FROM z.terr_number
              OR t.district IS DISTINCT FROM z.district
              OR t.dist_number IS DISTINCT FROM z.dist_number THEN 'moved'
            ELSE 'kept' END AS outcome
FROM targets t
LEFT JOIN volumes USING (rel_id)
LEFT JOIN zip_alignment_pcp z ON z.zip = t.zip
