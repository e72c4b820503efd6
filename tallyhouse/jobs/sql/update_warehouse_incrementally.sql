WITH
by_product AS (FROM changed_sales JOIN dim_product USING (product_key)),
by_customer AS (FROM changed_sales JOIN changed_customers USING (customer_key))
SELECT table_name, year(date_key) AS year, count(DISTINCT (date_key, grain)) AS row_count,
       sum(amount) AS revenue
FROM (
    SELECT 'fact_product_sales' AS table_name, date_key, product_key AS grain, amount FROM by_product
    UNION ALL SELECT 'fact_productline_sales', date_key, product_line, amount FROM by_product
    UNION ALL SELECT 'fact_city_sales', date_key, customer_key::VARCHAR, amount FROM by_customer
    UNION ALL SELECT 'fact_office_sales', date_key, office_key, amount
    FROM by_customer SEMI JOIN dim_office USING (office_key)
)
GROUP BY ALL
