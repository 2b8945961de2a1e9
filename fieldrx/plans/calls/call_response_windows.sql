-- The account's volume in the 28 days before and after each call.
WITH daily AS (
    SELECT rel_id, rx_date, sum(focus) AS focus, sum(trx) AS trx FROM ${market_facts} GROUP BY ALL
)
SELECT call_id, account_id, call_date,
       sum(if(rx_date < call_date, focus, 0))::DOUBLE AS focus_before,
       sum(if(rx_date > call_date, focus, 0))::DOUBLE AS focus_after,
       sum(if(rx_date < call_date, trx, 0))::DOUBLE AS market_before,
       sum(if(rx_date > call_date, trx, 0))::DOUBLE AS market_after,
       call_date + 28 <= DATE '2024-06-14' AS is_complete
FROM (SELECT call_id, account_id, call_date_time::DATE AS call_date FROM call_log)
LEFT JOIN daily ON rel_id = account_id AND rx_date BETWEEN call_date - 28 AND call_date + 28
WHERE account_id IS NOT NULL AND call_date IS NOT NULL
GROUP BY call_id, account_id, call_date
