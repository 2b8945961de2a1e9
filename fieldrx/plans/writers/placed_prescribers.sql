-- Every prescriber with the main force's areas for their ZIP.
SELECT p.*,
       coalesce(z.region, '*Unassigned') AS region,
       coalesce(z.district, '*Unassigned') AS district,
       coalesce(z.territory, '*Unassigned') AS territory,
       coalesce(z.terr_number, '0') AS terr_number
FROM prescribers p
LEFT JOIN zip_alignment z ON z.zip = p.zip
