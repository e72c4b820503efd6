WITH RECURSIVE
teams (leader, member) AS (
    SELECT employee_number, employee_number FROM employees
    UNION
    SELECT leader, employee_number FROM teams JOIN employees ON reports_to = member
),
credited AS (
    SELECT sales_rep_employee_number AS member, sum(amount) AS revenue
    FROM sales JOIN customers ON customer_number = customer_key GROUP BY ALL
)
SELECT leader AS employee_number, coalesce(sum(revenue) FILTER (member = leader), 0) AS own_revenue,
       count(*) AS team_size, coalesce(sum(revenue), 0) AS team_revenue
FROM teams LEFT JOIN credited USING (member)
GROUP BY leader
