-- What the tabs of retired-product writers hold, and where they stand in their workbooks.
SELECT DISTINCT file_name, rel_id, 2 + (new_writer_rows > 0)::BIGINT AS sheet_no,
       sheet_count + 1 AS sheet_count, last_name, first_name, pdrp_indicator, retired_trx
FROM ${weekly_writer_run} JOIN ${sunset_report} USING (area_level, area_name)
