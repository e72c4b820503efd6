-- Without fact_id, which may number the rows in any order.
SELECT date_key, product_key, product_name, product_line, sum(amount) AS total_revenue,
       sum(quantity_ordered)::BIGINT AS units_sold
FROM product_sales GROUP BY ALL
