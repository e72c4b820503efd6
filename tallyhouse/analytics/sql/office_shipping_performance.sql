SELECT office_key, year(order_date) || ' Q' || quarter(order_date) AS period, count(*) AS orders,
       count(shipped_date) AS shipped_orders,
       count(*) FILTER (shipped_date > required_date) AS late_orders,
       median(shipped_date - order_date) AS median_days
FROM order_headers JOIN candidate_customers ON customer_key = customer_number
WHERE order_date IS NOT NULL AND office_key IS NOT NULL
GROUP BY ALL
