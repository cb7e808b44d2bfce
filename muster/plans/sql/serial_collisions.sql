SELECT serial_number, count(*) AS sites, count(DISTINCT code_key) AS codes, count(DISTINCT client_id) AS owners,
       min(client_id) AS lowest_owner, max(client_id) AS highest_owner
FROM stored_sites
WHERE serial_number IS NOT NULL
GROUP BY serial_number
HAVING count(*) > 1
