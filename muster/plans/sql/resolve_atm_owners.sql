SELECT seq, site_key, client_id, owner_source, local_code, name FROM atms
