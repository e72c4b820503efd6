WITH quarters AS (
    SELECT product_line, quarterly AS period, year, quarter(date_key) AS quarter, sum(amount) AS revenue
    FROM product_sales GROUP BY ALL
)
SELECT now.product_line, now.period, now.revenue,
       now.revenue::DOUBLE / nullif(sum(now.revenue) OVER (PARTITION BY now.period), 0) AS share,
       past.revenue AS previous_revenue,
       (now.revenue - past.revenue)::DOUBLE / nullif(past.revenue, 0) AS growth
FROM quarters now LEFT JOIN quarters past
    ON (past.product_line, past.quarter, past.year + 1) = (now.product_line, now.quarter, now.year)
