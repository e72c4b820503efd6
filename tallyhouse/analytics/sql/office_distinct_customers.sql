SELECT office_key, period, count(DISTINCT customer_key) AS distinct_customers,
       count(DISTINCT (customer_key, date_key)) AS customer_days,
       count(DISTINCT order_number) AS orders
FROM (SELECT *, unnest([quarterly, "semi", annual]) AS period FROM office_sales)
GROUP BY ALL
