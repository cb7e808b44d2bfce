WITH RECURSIVE links AS (
    SELECT code_key, cycle_no, seq,
           CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
                THEN lower(id) END AS source_id
    FROM points WHERE code_key IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.code_key AS here, b.code_key AS there FROM links a JOIN links b USING (source_id)),
reachable(code_key, other_key) AS (
    SELECT code_key, code_key FROM links
    UNION SELECT code_key, there FROM reachable JOIN neighbours ON here = other_key
),
members AS (SELECT code_key, min(other_key) AS lineage FROM reachable GROUP BY code_key)
SELECT * EXCLUDE (lineage) FROM members JOIN (
    SELECT lineage, first(code_key ORDER BY cycle_no, seq) AS first_code,
           last(code_key ORDER BY cycle_no, seq) AS current_code,
           count(DISTINCT code_key) AS codes, count(DISTINCT source_id) AS source_ids
    FROM members JOIN links USING (code_key)
    GROUP BY lineage
) USING (lineage)
