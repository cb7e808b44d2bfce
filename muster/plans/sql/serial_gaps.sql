SELECT client_id, previous + 1 AS gap_start, serial_number - 1 AS gap_end, serial_number - previous - 1 AS missing
FROM (
    SELECT client_id, serial_number, lag(serial_number) OVER (PARTITION BY client_id ORDER BY serial_number) AS previous
    FROM stored_sites
    WHERE client_id IS NOT NULL AND serial_number IS NOT NULL
)
WHERE serial_number - previous > 1
