-- Every disagreement between a call-plan entry and the master or the map.
WITH comparisons(rel_id, issue, plan_value, other_value) AS (
    SELECT rel_id, 'flag_differs', c.pdrp_indicator, p.pdrp_indicator
    FROM call_plan c JOIN prescribers p USING (rel_id)
    UNION ALL
    SELECT rel_id, 'npi_differs', c.npi, p.npi FROM call_plan c JOIN prescribers p USING (rel_id)
    UNION ALL
    SELECT rel_id, 'zip_differs', c.zip, p.zip FROM call_plan c JOIN prescribers p USING (rel_id)
    UNION ALL
    SELECT rel_id, 'territory_differs', c.terr_number, z.terr_number
    FROM call_plan c JOIN zip_alignment_pcp z USING (zip)
)
SELECT * FROM comparisons WHERE plan_value IS DISTINCT FROM other_value
UNION ALL
SELECT rel_id, 'not_in_master', NULL, NULL FROM call_plan ANTI JOIN prescribers USING (rel_id)
UNION ALL
SELECT rel_id, 'zip_unaligned', zip, NULL FROM call_plan ANTI JOIN zip_alignment_pcp USING (zip)
