SELECT * FROM (
    SELECT site_key, serial,
           unnest(['name', 'short_name', 'billing_name', 'address', 'branch_id', 'city_id', 'active']) AS field,
           unnest([was.name, was.short_name, was.billing_name, was.address, was.branch_id::VARCHAR,
                   was.city_id::VARCHAR, was.active::VARCHAR]) AS old_value,
           unnest([name, short_name, billing_name, address, branch_id::VARCHAR,
                   city_id::VARCHAR, active::VARCHAR]) AS new_value
    FROM merged_sites
    WHERE feeds = 'both' AND was.is_stored
)
WHERE old_value IS DISTINCT FROM new_value
