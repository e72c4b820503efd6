SELECT 'dim_product' AS table_name, product_key AS missing_key, count(*) AS line_count,
       sum(amount) AS revenue
FROM sales ANTI JOIN dim_product USING (product_key) GROUP BY product_key
UNION ALL
SELECT 'dim_customer', customer_key::VARCHAR, count(*), sum(amount)
FROM sales ANTI JOIN dim_customer USING (customer_key) GROUP BY customer_key
UNION ALL
SELECT 'dim_office', office_key, count(*), sum(amount)
FROM customer_sales ANTI JOIN dim_office USING (office_key) GROUP BY office_key
