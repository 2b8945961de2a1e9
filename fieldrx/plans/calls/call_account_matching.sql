-- Each call's prescriber, by the first rule that fits exactly one.
WITH fits AS (
    SELECT call_id, rel_id, 1 AS place, 'account' AS matched_by
    FROM call_log JOIN prescribers ON rel_id = account_id
    UNION ALL
    SELECT call_id, rel_id, 2, 'npi'
    FROM call_log JOIN prescribers USING (npi) WHERE trim(npi, '0') <> ''
    UNION ALL
    SELECT call_id, rel_id, 3, 'name_zip'
    FROM call_log JOIN prescribers ON zip = zip_code
        AND lower(trim(first_name, ' ')) = lower(trim(attendee_first_name, ' '))
        AND lower(trim(last_name, ' ')) = lower(trim(attendee_last_name, ' '))
    WHERE zip <> '' AND trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> ''
), sole AS (
    SELECT * FROM fits QUALIFY count(*) OVER (PARTITION BY call_id, place) = 1
)
SELECT call_id, arg_min(rel_id, place) AS rel_id,
       coalesce(arg_min(matched_by, place), 'none') AS matched_by
FROM call_log LEFT JOIN sole USING (call_id)
GROUP BY call_id
