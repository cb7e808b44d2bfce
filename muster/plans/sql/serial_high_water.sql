WITH owners AS (
    SELECT client_id, count(is_stored) AS sites, max(serial_number) IS NULL AS seeded,
           coalesce(max(serial_number), client_id::HUGEINT * 10000) AS top
    FROM (SELECT client_id, serial_number, true AS is_stored FROM stored_sites
          UNION ALL BY NAME SELECT client_id FROM site_records)
    WHERE client_id IS NOT NULL
    GROUP BY client_id
)
SELECT client_id, sites, TRY_CAST(top AS BIGINT) AS high_water, seeded, TRY_CAST(top + 1 AS BIGINT) AS next_serial,
       top + 1 - client_id::HUGEINT * 10000 BETWEEN 1 AND 9999 AS in_range,
       top + 1 NOT BETWEEN -2147483648 AND 2147483647 AS overflows
FROM owners
