SELECT row_number() OVER (ORDER BY revenue DESC, office_key, period) AS place, *
FROM (
    SELECT office_key, city, country, quarterly AS period, sum(amount) AS revenue,
           count(DISTINCT order_number) AS orders,
           count(DISTINCT (customer_key, date_key)) AS customers
    FROM office_sales
    WHERE date_key BETWEEN '2024-02-01' AND '2025-11-30' AND country = 'Velmarra'
    GROUP BY ALL
)
