SELECT request_id,
       row_number() OVER (
           PARTITION BY request_id ORDER BY revenue DESC, product_name, product_line, period
       ) AS place,
       * EXCLUDE (request_id)
FROM (
    SELECT request_id, product_name, product_line,
           CASE view_name WHEN 'quarterly' THEN quarterly WHEN 'semi' THEN "semi" ELSE annual END AS period,
           sum(amount) AS revenue, sum(quantity_ordered)::BIGINT AS units
    FROM requests JOIN product_sales ON date_key BETWEEN first_day AND last_day
    GROUP BY ALL
)
QUALIFY place <= 8
