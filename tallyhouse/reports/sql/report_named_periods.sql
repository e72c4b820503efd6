SELECT year, period_name, country, make_date(year, first_month, 1) AS date_from,
       last_day(make_date(year, last_month, 1)) AS date_to, sum(amount) AS revenue,
       count(DISTINCT order_number) AS orders
FROM customer_sales
JOIN (VALUES
    ('Q1', 1, 3), ('Q2', 4, 6), ('Q3', 7, 9), ('Q4', 10, 12), ('H1', 1, 6), ('H2', 7, 12), ('Y', 1, 12)
) periods (period_name, first_month, last_month) ON month(date_key) BETWEEN first_month AND last_month
GROUP BY ALL
