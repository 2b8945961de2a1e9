-- A territory for each ZIP that is not on the map. Each donor is voted on by the others.
WITH donors AS (
    SELECT zip, terr_number FROM zip_alignment
    WHERE regexp_full_match(zip, '[0-9]{5}') AND terr_number <> '0'
), unplaced AS (
    SELECT rel_id, zip, trim(split_part(zip, '-', 1), ' ') AS digits,
           if(regexp_full_match(digits, '[0-9]{3,5}'), lpad(digits, 5, '0'), NULL) AS clean_zip
    FROM prescribers ANTI JOIN zip_alignment USING (zip)
), cases AS (
    SELECT DISTINCT clean_zip AS code, NULL AS own FROM unplaced
    UNION ALL
    FROM donors
), ballots AS (
    SELECT *, left(zip, n) AS prefix FROM donors, range(1, 6) t(n)
), longest AS (
    SELECT code, own, max(prefix) AS prefix, max(n)::INTEGER AS prefix_length
    FROM (SELECT *, left(code, n) AS prefix FROM cases, range(1, 6) t(n))
    JOIN (SELECT prefix, count(*) AS voters FROM ballots GROUP BY ALL) USING (prefix)
    WHERE voters > if(own IS NULL, 0, 1)
    GROUP BY code, own
), placed AS (
    SELECT code, own, prefix_length, terr_number,
           count(*) / sum(count(*)) OVER (PARTITION BY code, own) AS support
    FROM longest JOIN ballots USING (prefix)
    WHERE own IS NULL OR zip <> code
    GROUP BY code, own, prefix_length, terr_number
    QUALIFY row_number() OVER (PARTITION BY code, own ORDER BY count(*) DESC, terr_number) = 1
), accuracies AS (
    SELECT prefix_length, avg((own = terr_number)::INTEGER) AS accuracy FROM placed GROUP BY ALL
)
SELECT rel_id, zip, clean_zip, coalesce(prefix_length, 0) AS prefix_length, terr_number, support,
       accuracy
FROM unplaced
LEFT JOIN placed ON code = clean_zip AND own IS NULL
LEFT JOIN accuracies USING (prefix_length)
