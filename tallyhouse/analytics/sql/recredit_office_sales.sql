SELECT office_key, year, coalesce(earlier.revenue, 0) AS revenue_before,
       coalesce(later.revenue, 0) AS revenue_after, revenue_after - revenue_before AS difference
FROM (SELECT office_key, year, sum(amount) AS revenue FROM office_sales GROUP BY ALL) earlier
FULL JOIN (
    SELECT office_key, year, sum(amount) AS revenue
    FROM sales JOIN changed_customers USING (customer_key) JOIN dim_office USING (office_key)
    GROUP BY ALL
) later USING (office_key, year)
