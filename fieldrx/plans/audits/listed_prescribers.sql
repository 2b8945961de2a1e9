-- Each prescriber on a writer sheet once, as the sheets show them.
SELECT rel_id, region, district, territory, pdrp_indicator, region_rank, district_rank,
       territory_rank, focus_trx, bool_or(area_level <> 'territory') AS is_active
FROM ${writer_sheet_rows}
GROUP BY ALL
