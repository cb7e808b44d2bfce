SELECT min(seq) AS first_seq, cycle_no, max(seq) AS last_seq, count(*) AS records,
       first(site_key ORDER BY seq) AS site_key, last(name ORDER BY seq) AS name,
       last(address ORDER BY seq) AS address, last(branch ORDER BY seq) AS branch
FROM points
GROUP BY cycle_no, code_key, CASE WHEN code_key IS NULL THEN seq END
