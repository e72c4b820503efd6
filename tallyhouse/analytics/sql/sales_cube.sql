SELECT coalesce(quarterly, "semi", annual) AS period, country, product_line, sum(amount) AS revenue,
       sum(quantity_ordered)::BIGINT AS units, count(DISTINCT order_number) AS orders
FROM customer_sales JOIN dim_product USING (product_key)
GROUP BY GROUPING SETS (quarterly, "semi", annual, ()), CUBE (country, product_line)
HAVING count(*) > 0
