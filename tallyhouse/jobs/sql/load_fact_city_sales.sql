-- Without fact_id, which may number the rows in any order.
SELECT date_key, customer_key, city, country, sum(amount) AS total_revenue,
       count(DISTINCT order_number) AS order_count
FROM customer_sales GROUP BY ALL
