SELECT row_number() OVER (ORDER BY revenue DESC, product_name, product_line, period) AS place, *
FROM (
    SELECT product_name, product_line, "semi" AS period, sum(amount) AS revenue,
           sum(quantity_ordered)::BIGINT AS units
    FROM product_sales WHERE date_key BETWEEN '2024-01-01' AND '2025-09-30' GROUP BY ALL
)
QUALIFY place <= 8
