WITH RECURSIVE ending (employee_number, outcome, top_employee_number, depth) AS (
    SELECT employee_number, if(reports_to IS NULL, 'top', 'broken'), employee_number, 0
    FROM employees
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_number FROM employees)
    UNION ALL
    SELECT employees.employee_number, outcome, top_employee_number, depth + 1
    FROM employees JOIN ending ON reports_to = ending.employee_number
)
SELECT employee_number, coalesce(outcome, 'loop') AS outcome, top_employee_number, depth
FROM employees LEFT JOIN ending USING (employee_number)
