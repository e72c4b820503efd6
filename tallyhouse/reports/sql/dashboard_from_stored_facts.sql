SELECT section,
       row_number() OVER (
           PARTITION BY section
           ORDER BY revenue DESC, product_name, product_line, office_key, city, country, period
       ) AS place,
       product_name, product_line, office_key, city, country, period, revenue, orders, units, customers
FROM (
    SELECT 'city_sales' AS section, 15 AS most, city, country, quarterly AS period,
           sum(amount) AS revenue, count(DISTINCT order_number) AS orders
    FROM customer_sales
    WHERE date_key BETWEEN '2024-02-15' AND '2025-08-20' AND country = 'Kharunet' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'productline_sales' AS section, product_line, quarterly AS period,
           sum(amount) AS revenue, sum(quantity_ordered)::BIGINT AS units
    FROM product_sales WHERE date_key BETWEEN '2024-02-15' AND '2025-08-20' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'product_sales' AS section, 8 AS most, product_name, product_line, quarterly AS period,
           sum(amount) AS revenue, sum(quantity_ordered)::BIGINT AS units
    FROM product_sales WHERE date_key BETWEEN '2024-02-15' AND '2025-08-20' GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'office_sales' AS section, office_key, city, country, quarterly AS period,
           sum(amount) AS revenue, count(DISTINCT order_number) AS orders,
           count(DISTINCT (customer_key, date_key)) AS customers
    FROM office_sales
    WHERE date_key BETWEEN '2024-02-15' AND '2025-08-20' AND country = 'Kharunet' GROUP BY ALL
)
QUALIFY place <= coalesce(most, place)
