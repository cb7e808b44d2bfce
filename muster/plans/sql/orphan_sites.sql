SELECT * FROM (
    SELECT site_key, serial, s.client_id,
           CASE WHEN s.client_id IS NULL OR s.client_id = 0 THEN 'unassigned'
                WHEN NOT c.active AND s.active THEN 'inactive'
                WHEN c.client_id IS NOT NULL THEN 'ok'
                WHEN s.client_id IN (SELECT code_number FROM clients) THEN 'pending'
                ELSE 'unknown' END AS owner_state,
           EXISTS (FROM branches WHERE id = s.branch_id) AS branch_known,
           EXISTS (FROM cities WHERE id = s.city_id) AS city_known
    FROM site_master s LEFT JOIN client_master c ON c.client_id = s.client_id
)
WHERE owner_state <> 'ok' OR NOT branch_known OR NOT city_known
