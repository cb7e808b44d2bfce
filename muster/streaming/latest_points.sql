SELECT code_key, first(site_key) OVER code AS site_key, first(client_id) OVER code AS client_id,
       name, address, branch_id, city_id, first(cycle_no) OVER code AS first_cycle_no, cycle_no AS last_cycle_no,
       count(*) OVER code AS records
FROM points
WHERE code_key IS NOT NULL
WINDOW code AS (PARTITION BY code_key ORDER BY cycle_no, seq)
QUALIFY lead(seq) OVER code IS NULL
