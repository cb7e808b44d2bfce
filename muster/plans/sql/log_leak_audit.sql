SELECT log_id, field, worker, ts,
       len(regexp_extract_all(line, '(?i:' || field || ')[''"]:[\s\v\x85\pZ]*(?:[0-9]|[''"][A-Za-z0-9])')) AS leaks
FROM (SELECT *, unnest(['tax_identification', 'client_code']) AS field FROM logs)
WHERE leaks > 0
