WITH events AS (
    SELECT worker, ts, batch.entity, nullif(batch.size, '')::BIGINT AS size,
           lead(message) OVER (PARTITION BY worker ORDER BY ts, log_id)
               = 'batch ' || batch.number || ' of ' || batch.entity || ' rolled back' AS undone
    FROM logs WHERE batch.entity <> ''
)
SELECT ts::DATE AS log_date, entity, count(*) AS batches, sum(size)::BIGINT AS records,
       count(*) FILTER (undone) AS rolled_back_batches, sum(if(undone, size, 0))::BIGINT AS rolled_back_records,
       count(DISTINCT worker) AS workers
FROM events
WHERE size IS NOT NULL
GROUP BY log_date, entity
