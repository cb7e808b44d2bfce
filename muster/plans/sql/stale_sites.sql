WITH listed AS (SELECT code_key FROM site_records QUALIFY cycle_no = max(cycle_no) OVER (PARTITION BY entity))
SELECT site_key, serial, client_id, site_type,
       (SELECT max(cycle_no) FROM site_records r WHERE r.code_key = s.code_key) AS last_cycle_no
FROM stored_sites s
WHERE active AND NOT EXISTS (FROM listed l WHERE l.code_key = s.code_key)
