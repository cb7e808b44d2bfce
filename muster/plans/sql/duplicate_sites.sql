SELECT client_id, city_id, regexp_replace(trim(lower(address), ' '), ' +', ' ', 'g') AS address_key,
       count(DISTINCT code_key) AS codes, count(DISTINCT code_key) FILTER (active) AS active_codes,
       first(code_key ORDER BY added_on NULLS LAST, code_key) AS oldest_code
FROM stored_sites
WHERE site_type = 0 AND client_id > 0 AND site_key IS NOT NULL AND city_id IS NOT NULL AND address_key <> ''
GROUP BY ALL
HAVING codes > 1
