SELECT 'dim_order_details' AS table_name, count(*) AS row_count, coalesce(sum(amount), 0) AS revenue
FROM sales
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'dim_office', count(*), NULL FROM dim_office
UNION ALL SELECT 'fact_stock_health', count(*), NULL FROM stock
UNION ALL
SELECT 'fact_city_sales', count(DISTINCT (date_key, customer_key)), coalesce(sum(amount), 0)
FROM customer_sales
UNION ALL
SELECT 'fact_productline_sales', count(DISTINCT (date_key, product_line)), coalesce(sum(amount), 0)
FROM product_sales
UNION ALL
SELECT 'fact_product_sales', count(DISTINCT (date_key, product_key)), coalesce(sum(amount), 0)
FROM product_sales
UNION ALL
SELECT 'fact_office_sales', count(DISTINCT (date_key, office_key)), coalesce(sum(amount), 0)
FROM office_sales
