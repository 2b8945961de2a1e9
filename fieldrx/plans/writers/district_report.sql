-- The sheet rows of every district's active writers.
SELECT rel_id,
       1 + row_number() OVER (
           PARTITION BY district ORDER BY region_rank NULLS LAST, last_name NULLS FIRST, rel_id
       ) AS row_no,
       * EXCLUDE (rel_id, is_active, is_ranked)
FROM ${nameable_writers}
WHERE is_active
  AND district IN (SELECT area_name FROM ${area_hierarchy} WHERE area_level = 'district')
