WITH
loaded_employees AS (
    FROM employees WHERE office_code IS NULL OR office_code IN (SELECT office_code FROM offices)
),
loaded_products AS (
    FROM products
    WHERE product_line IS NULL OR product_line IN (SELECT product_line FROM productlines)
),
loaded_customers AS (
    FROM customers WHERE sales_rep_employee_number IS NULL
        OR sales_rep_employee_number IN (SELECT employee_number FROM loaded_employees)
),
loaded_orders AS (
    FROM order_headers WHERE customer_number IS NULL
        OR customer_number IN (SELECT customer_number FROM loaded_customers)
),
loaded_payments AS (FROM payments SEMI JOIN loaded_customers USING (customer_number)),
loaded_lines AS (
    FROM orderdetails
    SEMI JOIN loaded_orders USING (order_number) SEMI JOIN loaded_products USING (product_code)
)
SELECT *, rows_read - rows_loaded AS rows_rejected
FROM (VALUES
    ('productlines', (SELECT count(*) FROM productlines), (SELECT count(*) FROM productlines)),
    ('offices', (SELECT count(*) FROM offices), (SELECT count(*) FROM offices)),
    ('employees', (SELECT count(*) FROM employees), (SELECT count(*) FROM loaded_employees)),
    ('products', (SELECT count(*) FROM products), (SELECT count(*) FROM loaded_products)),
    ('customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM loaded_customers)),
    ('order_headers', (SELECT count(*) FROM order_headers), (SELECT count(*) FROM loaded_orders)),
    ('payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM loaded_payments)),
    ('orderdetails', (SELECT count(*) FROM orderdetails), (SELECT count(*) FROM loaded_lines))
) counts (table_name, rows_read, rows_loaded)
