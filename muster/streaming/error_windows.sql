SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, logger, count(*) AS records,
       count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level = 'ERROR') AS errors,
       errors / records AS error_share, max(ts) FILTER (level = 'ERROR') AS last_error_at
FROM logs
GROUP BY window_start, logger
