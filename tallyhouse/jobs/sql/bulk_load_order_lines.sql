WITH
typed AS (
    SELECT row_id, fault, try_cast(given['order_number'] AS BIGINT) AS order_number,
           given['product_code'] AS product_code,
           try_cast(given['quantity_ordered'] AS INTEGER) AS quantity_ordered,
           try_cast(given['price_each'] AS DECIMAL(10, 2)) AS price_each,
           try_cast(given['order_line_number'] AS SMALLINT) AS order_line_number
    FROM staged_faults WHERE target_table = 'orderdetails'
),
checked AS (
    SELECT * REPLACE (coalesce(fault, CASE
        WHEN order_number IS NULL OR product_code IS NULL THEN 'null_key'
        WHEN order_number NOT IN (SELECT order_number FROM order_headers)
            OR product_code NOT IN (SELECT product_code FROM products) THEN 'orphan'
        END) AS fault)
    FROM typed
),
loaded AS (
    SELECT DISTINCT ON (order_number, product_code) * EXCLUDE (fault)
    FROM checked ANTI JOIN orderdetails USING (order_number, product_code)
    WHERE fault IS NULL ORDER BY row_id
)
SELECT row_id, coalesce(fault, if(loaded.row_id IS NULL, 'duplicate', 'loaded')) AS outcome,
       loaded.* EXCLUDE (row_id)
FROM checked LEFT JOIN loaded USING (row_id)
