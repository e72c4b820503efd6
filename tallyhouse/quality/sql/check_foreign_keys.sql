SELECT *, count(*) AS row_count
FROM (
    SELECT 'employees' AS child_table, 'office_code' AS child_column, office_code AS missing_value
    FROM employees ANTI JOIN offices USING (office_code)
    UNION ALL SELECT 'customers', 'sales_rep_employee_number', sales_rep_employee_number::VARCHAR
    FROM customers ANTI JOIN employees ON employee_number = sales_rep_employee_number
    UNION ALL SELECT 'products', 'product_line', product_line
    FROM products ANTI JOIN productlines USING (product_line)
    UNION ALL SELECT 'order_headers', 'customer_number', customer_number::VARCHAR
    FROM order_headers ANTI JOIN customers USING (customer_number)
    UNION ALL SELECT 'payments', 'customer_number', customer_number::VARCHAR
    FROM payments ANTI JOIN customers USING (customer_number)
    UNION ALL SELECT 'orderdetails', 'order_number', order_number::VARCHAR
    FROM orderdetails ANTI JOIN order_headers USING (order_number)
    UNION ALL SELECT 'orderdetails', 'product_code', product_code
    FROM orderdetails ANTI JOIN products USING (product_code)
)
WHERE missing_value IS NOT NULL
GROUP BY ALL
