-- Each area's prescribers whose only week with a focus script in 104 is the data week.
WITH script_weeks AS (
    SELECT rel_id, week_ending FROM ${market_facts}
    WHERE product = 'RA1' GROUP BY ALL HAVING sum(trx) >= 1
), addressed AS (
    SELECT p.rel_id, p.pdrp_indicator, p.last_name, p.first_name, p.specialty, p.npi,
           c.rel_id IS NOT NULL AS in_call_plan,
           if(c.rel_id IS NULL, p.address1, c.address) AS address,
           if(c.rel_id IS NULL, p.city, c.city) AS city,
           if(c.rel_id IS NULL, p.state, c.state) AS state,
           if(c.rel_id IS NULL, p.zip, c.zip) AS zip
    FROM prescribers p
    JOIN script_weeks w ON w.rel_id = p.rel_id AND w.week_ending = DATE '2024-06-14'
    LEFT JOIN call_plan c ON c.rel_id = p.rel_id
    WHERE NOT EXISTS (
        SELECT 1 FROM script_weeks e
        WHERE e.rel_id = p.rel_id AND w.week_ending - e.week_ending BETWEEN 7 AND 7 * 103
    )
), placed AS (
    SELECT addressed.*,
           coalesce(region, '*Unassigned') AS region,
           coalesce(district, '*Unassigned') AS district,
           coalesce(territory, '*Unassigned') AS territory
    FROM addressed LEFT JOIN zip_alignment USING (zip)
)
SELECT area_level, rel_id, area_name, region, district, territory, pdrp_indicator, last_name,
       first_name, address, city, state, zip, specialty, in_call_plan, npi,
       DATE '2024-06-14' AS data_week
FROM (
    SELECT *, unnest(['region', 'district', 'territory']) AS area_level,
           unnest([region, district, territory]) AS area_name
    FROM placed
)
SEMI JOIN ${area_hierarchy} USING (area_level, area_name)
