SELECT country, period,
       row_number() OVER (
           PARTITION BY country, period ORDER BY revenue DESC, product_name, product_line
       ) AS place,
       product_name, product_line, revenue, units
FROM (
    SELECT country, quarterly AS period, product_name, product_line, sum(amount) AS revenue,
           sum(quantity_ordered)::BIGINT AS units
    FROM customer_sales JOIN dim_product USING (product_key) GROUP BY ALL
)
QUALIFY place <= 8
