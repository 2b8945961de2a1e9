-- How many rows each input check covers and how many fail it.
WITH checks(check_name, checked_rows, good_rows) AS (
    SELECT 'rx_prescriber', count(*), count(p.rel_id)
    FROM rx_facts f LEFT JOIN prescribers p ON p.rel_id = f.rel_id
    UNION ALL
    SELECT 'rx_complete', count(*), count(trx) FILTER (product IS NOT NULL AND rx_date IS NOT NULL)
    FROM rx_facts
    UNION ALL
    SELECT 'prescriber_zip', count(*), count(z.zip)
    FROM prescribers p LEFT JOIN zip_alignment z ON z.zip = p.zip
    UNION ALL
    SELECT 'prescriber_flag', count(*), count(*) FILTER (coalesce(pdrp_indicator, 'Y') = 'Y')
    FROM prescribers
    UNION ALL
    SELECT 'plan_prescriber', count(*), count(p.rel_id)
    FROM call_plan c LEFT JOIN prescribers p ON p.rel_id = c.rel_id
    UNION ALL
    SELECT 'plan_zip', count(*), count(z.zip)
    FROM call_plan c LEFT JOIN zip_alignment_pcp z ON z.zip = c.zip
    UNION ALL
    SELECT 'call_account', count(*), count(p.rel_id)
    FROM call_log c LEFT JOIN prescribers p ON p.rel_id = c.account_id
    UNION ALL
    SELECT 'call_parent', count(*), count(*) - count(c.parent_call_id) + count(p.call_id)
    FROM call_log c LEFT JOIN call_log p ON p.call_id = c.parent_call_id
    UNION ALL
    SELECT 'territory_name', count(*), count(*) FILTER (territory IS NULL OR codes <= 1)
    FROM (SELECT *, count(DISTINCT terr_number) OVER (PARTITION BY territory) AS codes
          FROM zip_alignment)
)
SELECT check_name, checked_rows, checked_rows - good_rows AS failed_rows,
       checked_rows = good_rows AS passed
FROM checks
