SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, city, country, period) AS place,
       * EXCLUDE (request_id)
FROM (
    SELECT request_id, city, country,
           CASE view_name WHEN 'quarterly' THEN quarterly WHEN 'semi' THEN "semi" ELSE annual END AS period,
           sum(amount) AS revenue, count(DISTINCT order_number) AS orders
    FROM requests JOIN customer_sales ON date_key BETWEEN first_day AND last_day
    WHERE only_country IS NULL OR only_country = country
    GROUP BY ALL
)
QUALIFY place <= 15
