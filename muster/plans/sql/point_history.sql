WITH appearances AS (
    SELECT code_key, cycle_no, struct_pack(name, address, branch_id, city_id) AS state
    FROM points WHERE code_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY code_key, cycle_no)
),
starts AS (
    FROM appearances QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY code_key ORDER BY cycle_no)
)
SELECT code_key, (row_number() OVER code)::INTEGER AS version_no, cycle_no AS from_cycle,
       lead(cycle_no) OVER code AS to_cycle, state.*
FROM starts
WINDOW code AS (PARTITION BY code_key ORDER BY cycle_no)
