-- The master after each prescriber's winning update.
WITH winners AS (
    SELECT * FROM ${applicable_updates}
    QUALIFY row_number() OVER (PARTITION BY rel_id ORDER BY effective_date DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id FROM prescribers ANTI JOIN winners USING (rel_id)
UNION ALL
SELECT * EXCLUDE (update_id, change_type, effective_date, received_at), update_id
FROM winners WHERE change_type = 'upsert'
