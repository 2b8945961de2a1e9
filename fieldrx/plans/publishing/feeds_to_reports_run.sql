-- The writer sheets on validated facts, the merged master and the calls without duplicates.
WITH winners AS (
    SELECT * FROM ${applicable_updates}
    QUALIFY row_number() OVER (PARTITION BY rel_id ORDER BY effective_date DESC, update_id DESC) = 1
), merged AS (
    SELECT * FROM prescribers ANTI JOIN winners USING (rel_id)
    UNION ALL
    SELECT * EXCLUDE (update_id, change_type, effective_date, received_at)
    FROM winners WHERE change_type = 'upsert'
), accepted AS (
    SELECT * FROM rx_facts
    WHERE rel_id <> '' AND rx_date <= loaded_at::DATE AND abs(coalesce(nrx, 0)) <= abs(trx)
      AND regexp_full_match(product, 'RA[1-6]|LA[1-3]|OR[1-4]|CG[12]|OLD1')
), cleaned AS (
    SELECT * FROM call_log ANTI JOIN ${duplicate_calls} USING (call_id)
)
SELECT area_level, rel_id, area_name, row_no, region_rank, district_rank, territory_rank, calls,
       pdrp_indicator, zip, trend, focus_trx, market_trx
FROM (
    WITH prescribers AS (FROM merged), rx_facts AS (FROM accepted), call_log AS (FROM cleaned)
    FROM ${writer_sheet_rows}
)
