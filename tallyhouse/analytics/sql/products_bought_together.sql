WITH items AS (
    SELECT order_number, product_key, count(*) OVER (PARTITION BY product_key) AS orders FROM sales
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders_together,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM sales) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY product_a, product_b, orders_a, orders_b
HAVING count(*) >= 5
