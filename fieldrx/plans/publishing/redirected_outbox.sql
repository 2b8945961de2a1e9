-- A sample of the messages, addressed to the test recipients under a warning.
WITH messages AS ${writer_messages}, first_district AS (
    SELECT * FROM messages
    WHERE area_level = 'district' AND area_no = 1
      AND parent_name = (SELECT area_name FROM messages WHERE area_level = 'region' AND area_no = 1)
), chosen AS (
    SELECT * FROM messages WHERE area_level = 'region'
    UNION ALL
    SELECT * FROM first_district
    UNION ALL
    SELECT * FROM messages
    WHERE area_level = 'territory' AND area_no = 1
      AND parent_name = (SELECT area_name FROM first_district)
)
SELECT area_level, parent_name, area_name, area_code, sender,
       'qa.one@example.com,qa.two@example.com' AS to_address, '' AS cc, subject,
       '<h3>This email is for testing and is only being sent to these recipients:<ul>'
           || '<li>qa.one@example.com</li><li>qa.two@example.com</li></ul></h3>' || body AS body,
       content_type, attachment
FROM chosen
