SELECT entity, field, width, count(*) AS value_count, max(size) AS max_length,
       quantile_disc(size, 0.5) AS p50, quantile_disc(size, 0.9) AS p90, quantile_disc(size, 0.99) AS p99
FROM (SELECT *, length(value)::INTEGER AS size FROM field_values WHERE value IS NOT NULL)
GROUP BY entity, field, width
