WITH described AS (
    SELECT client_id, cycle_no, coalesce(lower(rtrim(left(brand, 100), ' ')), '') AS brand,
           coalesce(lower(rtrim(left(model, 100), ' ')), '') AS model
    FROM atms WHERE client_id IS NOT NULL AND code_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY code_key ORDER BY cycle_no DESC, seq DESC) = 1
)
SELECT client_id, brand, model, count(*) AS atms,
       count(*) FILTER (cycle_no = (SELECT max(cycle_no) FROM atm_feed)) AS listed_atms,
       count(*) / sum(count(*)) OVER (PARTITION BY client_id) AS share
FROM described
GROUP BY client_id, brand, model
