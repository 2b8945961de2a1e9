-- Each prescriber's focus volume under every month heading of the writer sheet.
WITH months AS (
    SELECT report_month, 13 - row_number() OVER (ORDER BY report_month) AS n FROM report_months
), cells AS (
    SELECT unnest(header_cells) AS cell, generate_subscripts(header_cells, 1) AS column_no
    FROM report_templates WHERE template_name = 'writer_sheet'
), headings AS (
    SELECT column_no, report_month
    FROM cells JOIN months ON n = try_cast(regexp_extract(cell, '^[Ff]ocus [Cc](\d+)', 1) AS INT)
    WHERE n >= 1
), volumes AS (
    SELECT rel_id, report_month, sum(trx) AS trx
    FROM ${market_facts} JOIN months ON report_month = strftime(rx_date, '%Y%m')
    WHERE product = 'RA1' AND rel_id IS NOT NULL AND rx_date <= DATE '2024-06-14'
    GROUP BY ALL
)
SELECT rel_id, column_no::BIGINT AS column_no, 'Focus ' || h.report_month AS heading,
       sum(CASE WHEN v.report_month = h.report_month THEN trx ELSE 0 END)::DOUBLE AS focus_trx
FROM volumes v, headings h
GROUP BY ALL
