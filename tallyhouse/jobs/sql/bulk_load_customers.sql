WITH
typed AS (
    SELECT row_id, fault, try_cast(given['customer_number'] AS BIGINT) AS customer_number,
           given['customer_name'] AS customer_name, given['city'] AS city,
           given['country'] AS country,
           try_cast(given['sales_rep_employee_number'] AS BIGINT) AS sales_rep_employee_number,
           try_cast(given['credit_limit'] AS DECIMAL(10, 2)) AS credit_limit
    FROM staged_faults WHERE target_table = 'customers'
),
checked AS (
    SELECT typed.* REPLACE (coalesce(fault, CASE
        WHEN customer_number IS NULL THEN 'null_key'
        WHEN sales_rep_employee_number IS DISTINCT FROM employee_number THEN 'orphan' END) AS fault)
    FROM typed LEFT JOIN employees ON employee_number = sales_rep_employee_number
),
loaded AS (
    SELECT DISTINCT ON (customer_number) * EXCLUDE (fault)
    FROM checked ANTI JOIN customers USING (customer_number) WHERE fault IS NULL ORDER BY row_id
)
SELECT row_id, coalesce(fault, if(loaded.row_id IS NULL, 'duplicate', 'loaded')) AS outcome,
       loaded.* EXCLUDE (row_id)
FROM checked LEFT JOIN loaded USING (row_id)
