SELECT entity, seq, site_key, client_id, serial FROM inserted_sites WHERE feeds = 'both'
