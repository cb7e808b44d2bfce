SELECT branch_key, count(*) AS records, count(*) / (SELECT count(*) FROM point_feed) AS share,
       branch_matches, city_matches, branch_id, city_id
FROM points
GROUP BY branch_key, branch_matches, city_matches, branch_id, city_id
