-- Whether the reports list each prescriber at each level, and if not, the first reason.
SELECT p.rel_id, p.area_level, p.area_name,
       CASE WHEN s.rel_id IS NOT NULL THEN if(s.focus_trx IS NULL, 'masked', 'visible')
            WHEN a.area_name IS NULL THEN 'area_not_reported'
            WHEN d.rel_id IS NULL THEN 'no_market_facts'
            WHEN p.area_level = 'territory' AND d.territory_rank >= 10000 THEN 'ranked_too_low'
            WHEN p.area_level <> 'territory' AND d.focus_trx <= 0 THEN 'no_focus_volume'
            WHEN d.pdrp_indicator <> 'Y' THEN 'other_flag'
            ELSE 'restricted_unlisted' END AS reason
FROM (
    SELECT rel_id, unnest(['region', 'district', 'territory']) AS area_level,
           unnest([region, district, territory]) AS area_name
    FROM ${placed_prescribers}
) p
LEFT JOIN ${writer_sheet_rows} s ON s.rel_id = p.rel_id AND s.area_level = p.area_level
LEFT JOIN ${ranked_detail} d ON d.rel_id = p.rel_id
LEFT JOIN (SELECT DISTINCT area_level, area_name FROM ${area_hierarchy}) a
    ON a.area_level = p.area_level AND a.area_name = p.area_name
