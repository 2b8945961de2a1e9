-- Each document's basic measures, and whether it passes all the quality rules.
WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(three) OVER (PARTITION BY row_id, three) > 1), range(3) t(step)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed
           AND 10 * n_symbols <= n_words
           AND 2 * n_dup_lines <= len(lines)
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words
           AND 2 * len([w FOR w IN words IF regexp_matches(w, '[\p{Ll}\p{Lo}]')]) >= n_words AS kept
FROM texts LEFT JOIN repeated USING (row_id)
