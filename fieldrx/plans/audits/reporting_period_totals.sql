-- Control totals for each week and month of the reporting calendar.
WITH weeks AS (
    SELECT week_number::INTEGER AS n, strptime(week_ending, '%Y%m%d')::DATE AS ending
    FROM data_weeks
), today AS (
    SELECT ending FROM weeks WHERE n = 52
), periods(period_kind, period_no, label, first_day, last_day) AS (
    SELECT 'week', n, ending::VARCHAR, ending - 6, ending FROM weeks
    UNION ALL
    SELECT 'month', (row_number() OVER (ORDER BY report_month))::INTEGER, report_month,
           strptime(report_month, '%Y%m')::DATE,
           least(last_day(strptime(report_month, '%Y%m')), (SELECT ending FROM today))
    FROM report_months
), by_writer AS (
    SELECT p.*, rel_id, count(product) AS n, sum(focus) AS focus, sum(trx) AS trx
    FROM periods p LEFT JOIN ${market_facts} ON rx_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT period_kind, period_no, label, first_day, last_day,
       (SELECT ending FROM today) BETWEEN first_day AND last_day AS is_current,
       sum(n)::BIGINT AS fact_rows, coalesce(sum(focus), 0)::DOUBLE AS focus_trx,
       coalesce(sum(trx), 0)::DOUBLE AS market_trx, count(rel_id) FILTER (focus > 0) AS writers
FROM by_writer
GROUP BY period_kind, period_no, label, first_day, last_day
