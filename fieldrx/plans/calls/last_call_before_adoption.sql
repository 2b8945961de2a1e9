-- Each writer's first focus prescription and the calls on earlier days.
WITH adopters AS (
    SELECT rel_id, min(rx_date) AS first_rx_date FROM rx_facts
    WHERE product = 'RA1' AND trx > 0 AND rel_id IS NOT NULL AND rx_date <= DATE '2024-06-14'
    GROUP BY rel_id
)
SELECT rel_id, first_rx_date, count(call_id) OVER (PARTITION BY rel_id) AS calls_before,
       call_id, rep_id, (first_rx_date - call_date_time::DATE)::INTEGER AS days_to_rx
FROM adopters LEFT JOIN call_log ON account_id = rel_id AND call_date_time::DATE < first_rx_date
QUALIFY row_number() OVER (PARTITION BY rel_id ORDER BY call_date_time DESC, call_id DESC) = 1
