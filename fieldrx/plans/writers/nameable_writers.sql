-- The ranked prescribers whom a sheet may name, masked, with the sheet selections they pass.
WITH detail AS ${ranked_detail}
SELECT d.rel_id, d.region, d.district, d.territory,
       shown.region_rank, shown.district_rank, shown.territory_rank, c.calls, d.pdrp_indicator,
       p.last_name, p.first_name, p.middle_initial, p.title, p.address1, p.address2, p.city,
       p.state, p.zip, p.specialty, p.tier, d.share, d.trend, d.market_trend,
       shown.focus_trx_this_week, shown.focus_trx, shown.market_trx,
       shown.focus_202307, shown.focus_202308, shown.focus_202309, shown.focus_202310,
       shown.focus_202311, shown.focus_202312, shown.focus_202401, shown.focus_202402,
       shown.focus_202403, shown.focus_202404, shown.focus_202405, shown.focus_202406,
       p.npi, DATE '2024-06-14' AS data_week,
       d.focus_trx > 0 AS is_active, d.territory_rank < 10000 AS is_ranked
FROM detail d
JOIN prescribers p ON p.rel_id = d.rel_id
LEFT JOIN detail shown ON shown.rel_id = d.rel_id AND shown.pdrp_indicator IS NULL
LEFT JOIN ${call_counts} c ON c.rel_id = d.rel_id
WHERE d.pdrp_indicator IS NULL
   OR d.pdrp_indicator = 'Y' AND (d.territory_rank <= 10 OR d.focus_trx > 52)
