WITH records AS (
    SELECT 'clients' AS entity, cycle_no, seq, client_code AS code,
           [business_name, commercial_name, identification_type, tax_identification, client_type, acronym,
            is_active::VARCHAR] AS fields
    FROM client_feed
    UNION ALL SELECT 'points', cycle_no, seq, code, [name, address, branch] FROM point_feed
    UNION ALL SELECT 'atms', cycle_no, seq, internal_code, [client_code, name, brand, model, client_name] FROM atm_feed
),
cycles AS (
    SELECT entity, cycle_no, lead(cycle_no) OVER (PARTITION BY entity ORDER BY cycle_no) AS next_cycle_no
    FROM records GROUP BY entity, cycle_no
),
snapshots AS (
    SELECT entity, cycle_no, lower(rtrim(left(code, 50), ' ')) AS code_key, seq, fields
    FROM records WHERE code IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY entity, cycle_no, code_key)
),
earlier AS (
    SELECT entity, next_cycle_no AS cycle_no, code_key, seq, fields
    FROM snapshots JOIN cycles USING (entity, cycle_no) WHERE next_cycle_no IS NOT NULL
)
SELECT entity, cycle_no, code_key,
       CASE WHEN e.seq IS NULL THEN 'added' WHEN s.seq IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       e.seq AS old_seq, s.seq AS new_seq
FROM earlier e FULL JOIN snapshots s USING (entity, cycle_no, code_key)
WHERE e.fields IS DISTINCT FROM s.fields
