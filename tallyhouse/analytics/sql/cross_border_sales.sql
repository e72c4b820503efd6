SELECT year, buyer.country AS customer_country, office.country AS office_country,
       sum(amount) AS revenue, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_key) AS distinct_customers, buyer.country = office.country AS domestic
FROM customer_sales buyer JOIN dim_office office USING (office_key)
GROUP BY ALL
