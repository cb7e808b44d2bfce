SELECT entity, cycle_no, field, count(*) AS records, count(*) - count(value) AS null_values,
       count(*) FILTER (trim(value, ' ') = '') AS blank_values, count(*) FILTER (length(value) > width) AS over_width,
       coalesce(sum(length(value) - width) FILTER (length(value) > width), 0)::BIGINT AS lost_chars,
       max(length(value))::INTEGER AS max_length
FROM field_values
GROUP BY entity, cycle_no, field
