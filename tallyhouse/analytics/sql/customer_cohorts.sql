WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (SELECT customer_key, min(date_key) AS joined, arg_min(quarterly, date_key) AS cohort
          FROM sales GROUP BY ALL)
)
SELECT cohort, 4 * (year - year(joined)) + quarter(date_key) - quarter(joined) AS quarters_since,
       cohort_size, count(DISTINCT customer_key) AS active_customers,
       active_customers / cohort_size AS retention, sum(amount) AS revenue
FROM sales JOIN members USING (customer_key)
GROUP BY cohort, quarters_since, cohort_size
