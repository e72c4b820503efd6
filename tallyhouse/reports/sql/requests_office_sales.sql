SELECT request_id, office_key, city, country,
       CASE view_name WHEN 'quarterly' THEN quarterly WHEN 'semi' THEN "semi" ELSE annual END AS period,
       sum(amount) AS revenue, count(DISTINCT order_number) AS orders,
       count(DISTINCT (customer_key, date_key)) AS customers
FROM requests JOIN office_sales ON date_key BETWEEN first_day AND last_day
WHERE only_country IS NULL OR only_country = country
GROUP BY ALL
