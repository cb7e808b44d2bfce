SELECT c.client_id, c.name, count(s.client_id) AS sites, count(*) FILTER (site_type = 0) AS points,
       count(*) FILTER (site_type = 1) AS atms, count(*) FILTER (s.active) AS active_sites,
       count(DISTINCT s.city_id) AS city_count, max(added_on) AS last_added_on,
       rank() OVER (ORDER BY count(s.client_id) DESC) AS size_rank
FROM client_master c LEFT JOIN site_master s ON s.client_id = c.client_id
GROUP BY c.client_id, c.name
