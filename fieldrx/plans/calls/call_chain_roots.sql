-- Each call's root, found by walking down from the roots; a call that is never reached loops.
WITH RECURSIVE reached(call_id, root_call_id, depth, status) AS (
    SELECT call_id, call_id, 0::BIGINT, if(parent_call_id IS NULL, 'complete', 'orphaned')
    FROM call_log c WHERE NOT EXISTS (SELECT 1 FROM call_log p WHERE p.call_id = c.parent_call_id)
    UNION ALL
    SELECT c.call_id, root_call_id, depth + 1, status
    FROM reached r JOIN call_log c ON c.parent_call_id = r.call_id
)
SELECT call_id, root_call_id, depth,
       nullif(count(root_call_id) OVER (PARTITION BY root_call_id), 0) AS chain_size,
       coalesce(status, 'loop') AS chain_status
FROM call_log LEFT JOIN reached USING (call_id)
