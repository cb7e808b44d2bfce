SELECT * FROM (
    SELECT code_key, seq, stated_id, prefix_id,
           (SELECT min(client_id) FROM stored_sites s WHERE s.code_key = a.code_key) AS stored_id
    FROM atms a
    WHERE code_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_key ORDER BY cycle_no DESC, seq DESC) = 1
)
WHERE stated_id <> prefix_id OR stated_id <> stored_id OR prefix_id <> stored_id
