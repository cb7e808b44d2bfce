SELECT code_key, count(*) FILTER (entity = 'points') AS point_records, count(*) FILTER (entity = 'atms') AS atm_records,
       count(DISTINCT (cycle_no, entity)) - count(DISTINCT cycle_no) AS shared_cycles,
       last(entity ORDER BY turn) AS last_entity, last(name ORDER BY turn) AS last_name,
       (SELECT count(*) FROM stored_sites s WHERE s.code_key = r.code_key) AS stored_rows
FROM site_records r
WHERE code_key IS NOT NULL
GROUP BY code_key
HAVING count(DISTINCT entity) = 2
