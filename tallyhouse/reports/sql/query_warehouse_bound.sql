SELECT month(date_key) AS month, monthname(date_key) AS month_name, product_line,
       sum(amount) AS revenue, sum(quantity_ordered)::BIGINT AS units,
       count(DISTINCT order_number) AS orders
FROM customer_sales JOIN dim_product USING (product_key)
WHERE country = 'Tal''Moresh' AND year = 2024
GROUP BY ALL
