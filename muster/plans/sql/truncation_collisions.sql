SELECT code_key, count(DISTINCT lower(rtrim(full_code, ' '))) AS full_codes, count(*) AS records,
       last(full_code ORDER BY turn) AS winning_code
FROM site_records
GROUP BY code_key
HAVING full_codes > 1
