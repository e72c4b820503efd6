WITH
sent AS (
    SELECT target_table AS table_name, field_values[list_position(names, first_name)] AS key_1,
           if(second_name IS NULL, NULL, field_values[list_position(names, second_name)]) AS key_2,
           count(*) AS staged_count
    FROM staged JOIN (VALUES
        ('customers', 'customer_number', NULL), ('order_headers', 'order_number', NULL),
        ('orderdetails', 'order_number', 'product_code'), ('payments', 'customer_number', 'check_number')
    ) key_names (target_table, first_name, second_name) USING (target_table)
    GROUP BY ALL
),
held (table_name, key_1, key_2) AS (
    SELECT 'customers', customer_number::VARCHAR, NULL FROM customers
    UNION ALL SELECT 'order_headers', order_number::VARCHAR, NULL FROM order_headers
    UNION ALL SELECT 'orderdetails', order_number::VARCHAR, product_code FROM orderdetails
    UNION ALL SELECT 'payments', customer_number::VARCHAR, check_number FROM payments
)
SELECT sent.*, held.key_1 IS NOT NULL AS already_stored
FROM sent LEFT JOIN held ON sent.table_name = held.table_name AND sent.key_1 = held.key_1
    AND sent.key_2 IS NOT DISTINCT FROM held.key_2
WHERE already_stored OR staged_count > 1 OR sent.key_1 IS NULL
    OR sent.key_2 IS NULL AND sent.table_name IN ('orderdetails', 'payments')
