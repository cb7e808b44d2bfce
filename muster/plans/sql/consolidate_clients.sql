SELECT client_id, doc_number, min(client_id) OVER document AS survivor_id, count(*) OVER document AS group_size,
       arg_min(name, client_id) FILTER (name IS NOT NULL) OVER document AS survivor_name,
       if(client_id = survivor_id, 0, sites) AS sites_to_move, (sum(sites) OVER document)::BIGINT AS group_sites
FROM (SELECT *, (SELECT count(*) FROM site_master s WHERE s.client_id = c.client_id) AS sites FROM client_master c)
WHERE doc_number NOT IN (0, 999999999)
WINDOW document AS (PARTITION BY doc_number)
QUALIFY group_size > 1
