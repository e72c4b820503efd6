SELECT 'stock_health' AS section, count(*) AS entries, NULL::DECIMAL(38, 2) AS revenue FROM stock
UNION ALL
SELECT 'countries', count(DISTINCT country), NULL FROM dim_customer
UNION ALL
SELECT 'city_sales', count(*), coalesce(sum(earned), 0) FROM (
    SELECT sum(amount) AS earned FROM customer_sales GROUP BY city, country, year
    ORDER BY earned DESC LIMIT 15
)
UNION ALL
SELECT 'product_sales', count(*), coalesce(sum(earned), 0) FROM (
    SELECT sum(amount) AS earned FROM product_sales GROUP BY product_name, product_line, year
    ORDER BY earned DESC LIMIT 8
)
UNION ALL
SELECT 'productline_sales', count(DISTINCT (product_line, year)), coalesce(sum(amount), 0)
FROM product_sales
UNION ALL
SELECT 'office_sales', count(DISTINCT (office_key, year)), coalesce(sum(amount), 0)
FROM office_sales
