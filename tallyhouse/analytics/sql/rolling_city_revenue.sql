SELECT *,
       sum(revenue) OVER (
           PARTITION BY city, country ORDER BY date_key RANGE INTERVAL 27 DAYS PRECEDING
       ) AS revenue_28_days,
       sum(revenue) OVER (
           PARTITION BY city, country, year(date_key) ORDER BY date_key
       ) AS revenue_year_to_date
FROM (SELECT city, country, date_key, sum(amount) AS revenue FROM customer_sales GROUP BY ALL)
