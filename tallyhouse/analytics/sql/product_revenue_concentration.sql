SELECT product_key, revenue, row_number() OVER ranking AS place,
       sum(revenue) OVER ranking AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS running_share
FROM (SELECT product_key, sum(amount) AS revenue FROM product_sales GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, product_key)
