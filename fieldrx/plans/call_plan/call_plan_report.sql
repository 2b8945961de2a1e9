-- Every planned prescriber, ordered by recent focus volume.
SELECT rel_id,
       1 + row_number() OVER (
           ORDER BY trx DESC NULLS LAST, decile DESC NULLS LAST, terr NULLS FIRST,
                    last_name NULLS FIRST, rel_id
       ) AS row_no,
       p.district, terr AS territory, spec_code AS specialty, first_name, middle_name, last_name,
       address, city, state, zip AS zip_code, tier, decile AS long_decile, trx,
       last_week AS last_rx_week, pdrp_indicator AS pdrp
FROM call_plan p
LEFT JOIN ${recent_rx_summary} USING (rel_id)
