-- Each market writer's ranks, share, trends and volumes, before any selection or masking.
SELECT rel_id, region, district, territory, pdrp_indicator,
       rank() OVER (PARTITION BY region ORDER BY v.focus_trx DESC) AS region_rank,
       rank() OVER (PARTITION BY region, district ORDER BY v.focus_trx DESC) AS district_rank,
       rank() OVER (PARTITION BY region, district, territory ORDER BY v.focus_trx DESC)
           AS territory_rank,
       v.focus_trx::DOUBLE / nullif(v.market_trx, 0)::DOUBLE AS share,
       CASE WHEN focus_quarter = 0 THEN 'Gone'
            WHEN 300 * focus_quarter >= 103 * (v.focus_trx - focus_quarter) THEN 'Growing'
            WHEN 300 * focus_quarter <= 97 * (v.focus_trx - focus_quarter) THEN 'Declining'
            ELSE 'Flat' END AS trend,
       CASE WHEN market_quarter = 0 THEN 'Gone'
            WHEN 300 * market_quarter >= 103 * (v.market_trx - market_quarter) THEN 'Growing'
            WHEN 300 * market_quarter <= 97 * (v.market_trx - market_quarter) THEN 'Declining'
            ELSE 'Flat' END AS market_trend,
       focus_trx_this_week::DOUBLE AS focus_trx_this_week,
       v.focus_trx::DOUBLE AS focus_trx,
       v.market_trx::DOUBLE AS market_trx,
       coalesce(focus_202307, 0) AS focus_202307,
       coalesce(focus_202308, 0) AS focus_202308,
       coalesce(focus_202309, 0) AS focus_202309,
       coalesce(focus_202310, 0) AS focus_202310,
       coalesce(focus_202311, 0) AS focus_202311,
       coalesce(focus_202312, 0) AS focus_202312,
       coalesce(focus_202401, 0) AS focus_202401,
       coalesce(focus_202402, 0) AS focus_202402,
       coalesce(focus_202403, 0) AS focus_202403,
       coalesce(focus_202404, 0) AS focus_202404,
       coalesce(focus_202405, 0) AS focus_202405,
       coalesce(focus_202406, 0) AS focus_202406
FROM ${placed_prescribers}
JOIN ${yearly_volumes} v USING (rel_id)
LEFT JOIN ${monthly_volumes} USING (rel_id)
