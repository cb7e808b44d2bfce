WITH
-- Every text that is read as an integer somewhere, with that integer. Texts without one are left out.
integers AS (
    SELECT text, CASE WHEN trim(text, ' ') IN ('', '+', '-') THEN 0 ELSE TRY_CAST(text AS INTEGER) END::BIGINT AS value
    FROM (
        SELECT left(client_code, 50) AS text FROM client_feed
        UNION SELECT left(tax_identification, 50) FROM client_feed
        UNION SELECT split_part(left(code, 50), '-', 1) FROM point_feed
        UNION SELECT split_part(left(internal_code, 50), '-', 1) FROM atm_feed
        UNION SELECT left(client_code, 50) FROM atm_feed
        UNION SELECT serial FROM site_master
    )
    WHERE regexp_full_match(text, ' *[+-]?[0-9]* *')
),
clients AS (
    SELECT f.*, code.value AS code_number, doc.value AS doc_number
    FROM client_feed f
    LEFT JOIN integers code ON code.text = left(f.client_code, 50)
    LEFT JOIN integers doc ON doc.text = left(f.tax_identification, 50)
),
branch_names AS (SELECT lower(rtrim(name, ' ')) AS name_key, min(id) AS id, count(*) AS n FROM branches GROUP BY 1),
city_names AS (SELECT lower(rtrim(name, ' ')) AS name_key, min(id) AS id, count(*) AS n FROM cities GROUP BY 1),
points AS (
    SELECT f.*, lower(rtrim(site_key, ' ')) AS code_key,
           CASE WHEN contains(site_key, '-') THEN prefix.value ELSE 0 END AS client_id,
           substr(site_key, instr(site_key, '-') + 1) AS local_code,
           coalesce(b.id, 1) AS branch_id, coalesce(b.n, 0) AS branch_matches,
           coalesce(c.id, 11001) AS city_id, coalesce(c.n, 0) AS city_matches
    FROM (
        SELECT 'points' AS entity, 0 AS site_type, cycle_no, seq, id, left(code, 50) AS site_key,
               left(name, 150) AS name, left(address, 200) AS address, left(branch, 100) AS branch,
               lower(rtrim(left(branch, 100), ' ')) AS branch_key, code AS full_code
        FROM point_feed
    ) f
    LEFT JOIN integers prefix ON prefix.text = split_part(site_key, '-', 1)
    LEFT JOIN branch_names b ON b.name_key = branch_key
    LEFT JOIN city_names c ON c.name_key = branch_key
),
atms AS (
    SELECT f.*, lower(rtrim(site_key, ' ')) AS code_key, stated.value AS stated_id, prefix.value AS prefix_id,
           CASE WHEN stated.value IS NOT NULL THEN 'client_code'
                WHEN NOT contains(site_key, '-') THEN 'ownerless'
                WHEN prefix.value IS NOT NULL THEN 'prefix'
                ELSE 'default' END AS owner_source,
           CASE WHEN owner_source <> 'ownerless' THEN coalesce(stated.value, prefix.value, 0) END AS client_id,
           substr(site_key, instr(site_key, '-') + 1) AS local_code
    FROM (
        SELECT 'atms' AS entity, 1 AS site_type, cycle_no, seq, left(internal_code, 50) AS site_key,
               left(client_code, 50) AS client_code, left(name, 150) AS name, brand, model, internal_code AS full_code
        FROM atm_feed
    ) f
    LEFT JOIN integers stated ON stated.text = client_code
    LEFT JOIN integers prefix ON prefix.text = CASE WHEN contains(site_key, '-') THEN split_part(site_key, '-', 1) END
),
site_records AS (
    SELECT *, row_number() OVER (ORDER BY cycle_no, site_type, seq) AS turn,
           owner_source IS NOT DISTINCT FROM 'ownerless' AS ownerless
    FROM (SELECT * FROM points UNION ALL BY NAME SELECT * FROM atms)
),
stored_sites AS (
    SELECT s.*, lower(rtrim(site_key, ' ')) AS code_key, i.value AS serial_number
    FROM site_master s LEFT JOIN integers i ON i.text = s.serial
),
-- The site merge, once for each choice of feeds: 'points', 'atms' and 'both'.
merge_records AS (SELECT *, unnest([entity, 'both']) AS feeds FROM site_records WHERE NOT ownerless),
inserted_sites AS (
    SELECT r.*, (coalesce(top, client_id * 10000)
                 + row_number() OVER (PARTITION BY feeds, client_id ORDER BY turn))::VARCHAR AS serial
    FROM merge_records r
    LEFT JOIN (SELECT client_id, max(serial_number) AS top FROM stored_sites GROUP BY 1) USING (client_id)
    WHERE NOT EXISTS (FROM stored_sites s WHERE s.code_key = r.code_key)
      AND NOT EXISTS (FROM merge_records e WHERE e.feeds = r.feeds AND e.code_key = r.code_key AND e.turn < r.turn)
),
merged_sites AS (
    SELECT s.feeds, s AS was, s.site_key, s.serial, s.client_id, s.local_code,
           if(latest.turn IS NULL, s.name, latest.name) AS name,
           if(latest.turn IS NULL, s.short_name, latest.name) AS short_name,
           if(latest.turn IS NULL, s.billing_name, latest.name) AS billing_name,
           if(point.turn IS NULL, s.address, point.address) AS address,
           if(point.turn IS NULL, s.branch_id, point.branch_id) AS branch_id,
           if(point.turn IS NULL, s.city_id, point.city_id) AS city_id,
           s.added_on, s.site_type, if(latest.any_atm, true, s.active) AS active
    FROM (
        SELECT *, true AS is_stored, unnest(['points', 'atms', 'both']) AS feeds FROM stored_sites
        UNION ALL BY NAME
        SELECT feeds, code_key, site_key, serial, client_id, local_code, name, name AS short_name, name AS billing_name,
               if(site_type = 1, 'ATM', address) AS address, coalesce(branch_id, 1) AS branch_id,
               coalesce(city_id, 11001) AS city_id, DATE '2024-02-01' AS added_on, site_type, true AS active
        FROM inserted_sites
    ) s
    LEFT JOIN (
        SELECT *, bool_or(site_type = 1) OVER (PARTITION BY feeds, code_key) AS any_atm FROM merge_records
        QUALIFY turn = max(turn) OVER (PARTITION BY feeds, code_key)
    ) latest ON latest.feeds = s.feeds AND latest.code_key = s.code_key
    LEFT JOIN (
        FROM merge_records WHERE site_type = 0 QUALIFY turn = max(turn) OVER (PARTITION BY feeds, code_key)
    ) point ON point.feeds = s.feeds AND point.code_key = s.code_key
),
field_values AS (
    SELECT 'clients' AS entity, cycle_no,
           unnest(['client_code', 'business_name', 'commercial_name', 'identification_type', 'tax_identification',
                   'client_type', 'acronym']) AS field,
           unnest([50, 200, 200, 20, 50, 50, 50]) AS width,
           unnest([client_code, business_name, commercial_name, identification_type, tax_identification,
                   client_type, acronym]) AS value
    FROM client_feed
    UNION ALL
    SELECT 'points', cycle_no, unnest(['code', 'name', 'address', 'branch']), unnest([50, 150, 200, 100]),
           unnest([code, name, address, branch])
    FROM point_feed
    UNION ALL
    SELECT 'atms', cycle_no, unnest(['internal_code', 'client_code', 'name', 'brand', 'model', 'client_name']),
           unnest([50, 50, 150, 100, 100, 200]), unnest([internal_code, client_code, name, brand, model, client_name])
    FROM atm_feed
),
logs AS (
    SELECT DISTINCT *,
           strftime(ts, '%Y-%m-%d %H:%M:%S,%g') || ' - [' || level || '] - ' || logger || ' - ' || message AS plain,
           regexp_replace(
               regexp_replace(plain, '(''tax_identification'':)[\s\v\x1c-\x1f\x85\pZ]*''[^'']+''', '\1 ''***MASKED***''', 'g'),
               '(''client_code'':)[\s\v\x1c-\x1f\x85\pZ]*''[^'']+''', '\1 ''***MASKED***''', 'g') AS line,
           regexp_extract(message,
               '^batch ([0-9]{1,9}) of (clients|points|atms) (?:sent with ([0-9]{1,9}) records|rolled back)$',
               ['number', 'entity', 'size']) AS batch
    FROM sync_logs
)
