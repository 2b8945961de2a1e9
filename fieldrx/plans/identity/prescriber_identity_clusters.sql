-- The prescribers connected through shared registry numbers.
WITH RECURSIVE links AS (
    SELECT a.rel_id AS a, b.rel_id AS b FROM prescribers a JOIN prescribers b USING (npi)
    WHERE trim(npi, '0') <> ''
    UNION
    SELECT a.rel_id, b.rel_id FROM prescribers a JOIN prescribers b USING (dea_number)
    WHERE trim(dea_number, '0') <> ''
), reach(rel_id, other) AS (
    SELECT rel_id, rel_id FROM prescribers
    UNION
    SELECT rel_id, b FROM reach JOIN links ON a = other
)
SELECT rel_id, cluster_id, count(*) OVER members AS cluster_size,
       bool_or(pdrp_indicator IS NOT DISTINCT FROM 'Y') OVER members AS any_restricted,
       coalesce(sum(focus_trx) OVER members, 0)::DOUBLE AS cluster_focus_trx
FROM prescribers
JOIN (SELECT rel_id, min(other) AS cluster_id FROM reach GROUP BY rel_id) USING (rel_id)
LEFT JOIN ${yearly_volumes} USING (rel_id)
WINDOW members AS (PARTITION BY cluster_id)
