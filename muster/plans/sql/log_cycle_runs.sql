WITH numbered AS (
    SELECT *, count(*) FILTER (message = 'cycle started') OVER (PARTITION BY worker ORDER BY ts, log_id) AS run_no
    FROM logs
),
runs AS (
    SELECT first(log_id ORDER BY ts, log_id) AS start_log_id, worker, min(ts) AS started_at, max(ts) AS ended_at,
           count(*) AS records, count(*) FILTER (level = 'ERROR') AS errors,
           bool_or(message = 'cycle finished') AS finished, run_no
    FROM numbered WHERE run_no > 0 GROUP BY worker, run_no
)
SELECT * EXCLUDE (run_no),
       run_no - max(if(finished AND errors = 0, run_no, 0)) OVER (PARTITION BY worker ORDER BY run_no) AS failing_streak
FROM runs
