SELECT date_key, coalesce(earlier.lines, 0) AS lines_before, coalesce(later.lines, 0) AS lines_after,
       coalesce(later.revenue, 0) AS revenue_after
FROM (
    SELECT date_key FROM dim_date
    UNION SELECT order_date FROM order_winners WHERE NOT is_deleted AND order_date IS NOT NULL
)
LEFT JOIN (SELECT date_key, count(*) AS lines FROM sales GROUP BY ALL) earlier USING (date_key)
LEFT JOIN (
    SELECT date_key, count(*) AS lines, sum(amount) AS revenue FROM changed_sales GROUP BY ALL
) later USING (date_key)
