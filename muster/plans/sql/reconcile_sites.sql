WITH listed AS (
    SELECT DISTINCT client_id, code_key, true AS is_listed FROM site_records
    QUALIFY cycle_no = max(cycle_no) OVER (PARTITION BY entity)
),
kept AS (SELECT DISTINCT client_id, code_key, true AS is_stored FROM stored_sites)
SELECT client_id, count(is_listed) AS listed_codes, count(is_stored) AS stored_codes,
       count(*) FILTER (is_listed AND is_stored) AS in_both,
       count(*) FILTER (is_stored IS NULL) AS only_listed, count(*) FILTER (is_listed IS NULL) AS only_stored
FROM listed FULL JOIN kept USING (client_id, code_key)
WHERE client_id IS NOT NULL AND code_key IS NOT NULL
GROUP BY client_id
