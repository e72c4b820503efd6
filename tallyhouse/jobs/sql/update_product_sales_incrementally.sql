WITH
earlier AS (
    SELECT date_key, product_key, sum(amount) AS revenue, sum(quantity_ordered) AS units
    FROM product_sales GROUP BY ALL
),
later AS (
    SELECT date_key, product_key, sum(amount) AS revenue, sum(quantity_ordered) AS units
    FROM changed_sales JOIN dim_product USING (product_key) GROUP BY ALL
)
SELECT date_key, product_key,
       CASE WHEN earlier.units IS NULL THEN 'insert'
            WHEN later.units IS NULL THEN 'delete' ELSE 'update' END AS action,
       later.revenue AS total_revenue, later.units::BIGINT AS units_sold
FROM earlier FULL JOIN later USING (date_key, product_key)
WHERE earlier.revenue IS DISTINCT FROM later.revenue OR earlier.units IS DISTINCT FROM later.units
