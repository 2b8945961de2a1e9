-- The runs of days on which a prescriber exists with the same ZIP and privacy flag.
WITH states AS (
    SELECT rel_id, DATE '-infinity' AS since, true AS present, zip, pdrp_indicator FROM prescribers
    UNION ALL
    SELECT rel_id, effective_date, change_type = 'upsert', zip, pdrp_indicator
    FROM ${applicable_updates}
    QUALIFY update_id = max(update_id) OVER (PARTITION BY rel_id, effective_date)
), runs AS (
    SELECT *, lead(since, 1, DATE 'infinity') OVER (PARTITION BY rel_id ORDER BY since) AS until,
           row_number() OVER (PARTITION BY rel_id ORDER BY since) - row_number() OVER (
               PARTITION BY rel_id, present, zip, pdrp_indicator ORDER BY since
           ) AS run
    FROM states
)
SELECT rel_id, row_number() OVER (PARTITION BY rel_id ORDER BY min(since)) AS version_no,
       zip, pdrp_indicator, nullif(min(since), DATE '-infinity') AS valid_from,
       nullif(max(until), DATE 'infinity') AS valid_to
FROM runs
WHERE present
GROUP BY rel_id, zip, pdrp_indicator, run
