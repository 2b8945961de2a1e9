-- Every prescriber's areas and their codes.
SELECT rel_id, zip,
       coalesce(region, '*Unassigned') AS region, coalesce(reg_number, '0') AS reg_number,
       coalesce(district, '*Unassigned') AS district, coalesce(dist_number, '0') AS dist_number,
       coalesce(territory, '*Unassigned') AS territory, coalesce(terr_number, '0') AS terr_number
FROM prescribers LEFT JOIN zip_alignment USING (zip)
