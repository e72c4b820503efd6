SELECT table_name, row_count, row_count - whole AS null_keys, whole - different AS repeated_keys
FROM (
    SELECT 'productlines', count(*), count(product_line), count(DISTINCT product_line) FROM productlines
    UNION ALL SELECT 'offices', count(*), count(office_code), count(DISTINCT office_code) FROM offices
    UNION ALL SELECT 'employees', count(*), count(employee_number), count(DISTINCT employee_number)
    FROM employees
    UNION ALL SELECT 'customers', count(*), count(customer_number), count(DISTINCT customer_number)
    FROM customers
    UNION ALL SELECT 'products', count(*), count(product_code), count(DISTINCT product_code)
    FROM products
    UNION ALL SELECT 'order_headers', count(*), count(order_number), count(DISTINCT order_number)
    FROM order_headers
    UNION ALL SELECT 'orderdetails', count(*), count(pair), count(DISTINCT pair)
    FROM (SELECT order_number || ' ' || product_code AS pair FROM orderdetails)
    UNION ALL SELECT 'payments', count(*), count(pair), count(DISTINCT pair)
    FROM (SELECT customer_number || ' ' || check_number AS pair FROM payments)
) counts (table_name, row_count, whole, different)
