SELECT entity, seq,
       CASE WHEN ownerless THEN 'skip' WHEN stored > 0 THEN 'update_stored' WHEN seen THEN 'update_new'
            ELSE 'insert' END AS action,
       CASE action WHEN 'update_stored' THEN stored WHEN 'update_new' THEN 1 ELSE 0 END AS matched_rows
FROM (
    SELECT r.*, (SELECT count(*) FROM stored_sites s WHERE s.code_key = r.code_key) AS stored,
           EXISTS (FROM site_records e WHERE e.code_key = r.code_key AND e.turn < r.turn AND NOT e.ownerless) AS seen
    FROM site_records r
)
