SELECT seq, site_key, client_id, local_code, name, address, branch_id, city_id,
       branch_matches > 0 AS branch_found, city_matches > 0 AS city_found
FROM points
