SELECT (SELECT coalesce(list(DISTINCT country ORDER BY country), []) FROM dim_customer) AS countries,
       coalesce(min(date_key)::VARCHAR, '') AS date_min,
       coalesce(max(date_key)::VARCHAR, '') AS date_max
FROM sales
