-- The sheet rows of the trial region, the trial district and that district's territories.
SELECT area_level, rel_id, area_name, row_no, region_rank, district_rank, territory_rank, calls,
       focus_trx
FROM ${writer_sheet_rows}
WHERE area_level = 'region' AND area_name = 'Eastmark'
   OR area_level = 'district' AND area_name = 'Harbor Metro'
   OR area_level = 'territory' AND area_name IN (
       SELECT area_name FROM ${area_hierarchy}
       WHERE area_level = 'territory' AND parent_name = 'Harbor Metro'
   )
