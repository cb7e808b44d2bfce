-- DuckDB's levenshtein counts bytes, so each pair of names is first rewritten in one-byte characters.
WITH unknown AS (SELECT seq, branch_key FROM points WHERE branch_key <> '' AND branch_matches = 0),
distances AS (
    SELECT branch_key, id, array_to_string(list_distinct(string_split(branch_key || name_key, '')), '') AS used,
           array_to_string([chr(i::INTEGER) FOR i IN range(1, 128)], '') AS narrow,
           levenshtein(translate(branch_key, used, narrow), translate(name_key, used, narrow))::INTEGER AS edits
    FROM (SELECT DISTINCT branch_key FROM unknown)
    JOIN branch_names ON abs(length(branch_key) - length(name_key)) <= 2
)
SELECT seq, branch_key, suggested_id, edits
FROM unknown LEFT JOIN (
    SELECT branch_key, first(id ORDER BY edits, id) AS suggested_id, min(edits) AS edits
    FROM distances WHERE edits <= 2 GROUP BY branch_key
) USING (branch_key)
