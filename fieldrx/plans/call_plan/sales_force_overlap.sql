-- What each pair of a main and a primary-care territory has in common.
WITH pairs AS (
    SELECT coalesce(nullif(m.terr_number, ''), '0') AS main_terr_number,
           coalesce(nullif(z.terr_number, ''), '0') AS pcp_terr_number,
           count(*) AS prescriber_count, count(c.rel_id) AS planned,
           coalesce(sum(focus_trx), 0) AS trx
    FROM prescribers p
    LEFT JOIN zip_alignment m ON m.zip = p.zip
    LEFT JOIN zip_alignment_pcp z ON z.zip = p.zip
    LEFT JOIN call_plan c ON c.rel_id = p.rel_id
    LEFT JOIN ${yearly_volumes} v ON v.rel_id = p.rel_id
    GROUP BY 1, 2
)
SELECT * EXCLUDE (trx), trx::DOUBLE AS focus_trx,
       trx::DOUBLE / nullif(sum(trx) OVER (PARTITION BY main_terr_number), 0) AS share_of_main
FROM pairs
