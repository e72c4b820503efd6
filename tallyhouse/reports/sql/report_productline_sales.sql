SELECT row_number() OVER (ORDER BY revenue DESC, product_line, period) AS place, *
FROM (
    SELECT product_line, quarterly AS period, sum(amount) AS revenue,
           sum(quantity_ordered)::BIGINT AS units
    FROM product_sales WHERE date_key BETWEEN '2023-02-15' AND '2025-05-15' GROUP BY ALL
)
