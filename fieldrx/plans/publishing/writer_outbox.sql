-- The message of every area that has a recipient.
SELECT * FROM (
    SELECT area_level, parent_name, area_name, area_code, sender,
           CASE WHEN area_level = 'region' THEN 'sales.head@example.com' ELSE (
               SELECT min(email_address) FROM area_roster
               WHERE email_address <> ''
                 AND sales_area_level = if(area_level = 'district', 'Dist', 'Terr')
                 AND area_code = if(area_level = 'district', level2_code, level1_code)
           ) END AS to_address,
           if(area_level = 'region', 'analytics@example.com,sales.ops@example.com', '') AS cc,
           subject, body, content_type, attachment
    FROM ${writer_messages}
)
WHERE to_address IS NOT NULL
