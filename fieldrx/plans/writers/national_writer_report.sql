-- The active writers of the whole country as one list.
WITH ranked AS (
    SELECT rel_id,
           CASE WHEN pdrp_indicator IS NULL THEN rank() OVER (ORDER BY focus_trx DESC) END
               AS national_rank
    FROM ${ranked_detail}
)
SELECT rel_id, 'National' AS area_name, '10000' AS area_code,
       1 + row_number() OVER (ORDER BY national_rank NULLS LAST, last_name NULLS FIRST, rel_id)
           AS row_no,
       national_rank, district, territory, calls, share, trend, focus_trx
FROM ${nameable_writers} JOIN ranked USING (rel_id)
WHERE is_active
