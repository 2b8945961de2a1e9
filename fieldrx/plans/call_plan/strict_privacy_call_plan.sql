-- The call-plan list, masked before it is ordered.
WITH targets AS (
    SELECT c.*, coalesce(c.pdrp_indicator = 'Y' OR p.pdrp_indicator = 'Y', false) AS restricted
    FROM call_plan c LEFT JOIN prescribers p USING (rel_id)
)
SELECT t.rel_id,
       1 + row_number() OVER (
           ORDER BY trx DESC NULLS LAST, decile DESC NULLS LAST, terr NULLS FIRST,
                    last_name NULLS FIRST, t.rel_id
       ) AS row_no,
       restricted, decile AS long_decile, trx, last_week AS last_rx_week
FROM targets t
LEFT JOIN ${recent_rx_summary} r ON r.rel_id = t.rel_id AND NOT restricted
