SELECT depth, branch_id, city_id, site_type, b.name AS branch_name, sites, active_sites, owners
FROM (
    SELECT (3 - grouping(branch_id) - grouping(city_id) - grouping(site_type))::INTEGER AS depth,
           branch_id, city_id, site_type, count(*) AS sites, count(*) FILTER (active) AS active_sites,
           count(DISTINCT client_id) AS owners
    FROM site_master
    GROUP BY ROLLUP (branch_id, city_id, site_type)
)
LEFT JOIN branches b ON b.id = branch_id
