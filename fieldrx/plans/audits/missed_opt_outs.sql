WITH in_force AS (
    SELECT * FROM prescriber_updates
    WHERE effective_date <= '2024-06-14' AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY rel_id ORDER BY effective_date DESC, update_id DESC) = 1
), opt_outs AS (
    SELECT rel_id, 'change_feed' AS source FROM in_force
    WHERE change_type = 'upsert' AND pdrp_indicator = 'Y'
    UNION ALL
    SELECT rel_id, 'call_plan' FROM call_plan WHERE pdrp_indicator = 'Y'
    UNION ALL
    SELECT rel_id, 'same_npi' FROM prescribers
    WHERE trim(npi, '0') <> '' AND npi IN (SELECT npi FROM prescribers WHERE pdrp_indicator = 'Y')
)
SELECT rel_id, source, region, district, territory
FROM opt_outs JOIN ${ranked_detail} USING (rel_id)
WHERE pdrp_indicator IS NULL
