SELECT row_number() OVER (ORDER BY revenue DESC, city, period) AS place, *
FROM (
    SELECT min(city) AS city, min(country) AS country, annual AS period, sum(amount) AS revenue,
           count(DISTINCT order_number) AS orders
    FROM customer_sales s
    WHERE lower(strip_accents(rtrim(s.country, ' '))) = 'brevanne'
    GROUP BY lower(strip_accents(rtrim(s.city, ' '))), annual
)
QUALIFY place <= 15
