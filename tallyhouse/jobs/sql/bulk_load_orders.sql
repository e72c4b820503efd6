WITH
typed AS (
    SELECT row_id, fault, try_cast(given['order_number'] AS BIGINT) AS order_number,
           try_cast(given['order_date'] AS DATE) AS order_date,
           try_cast(given['required_date'] AS DATE) AS required_date,
           try_cast(given['shipped_date'] AS DATE) AS shipped_date,
           given['status'] AS status, given['comments'] AS comments,
           try_cast(given['customer_number'] AS BIGINT) AS customer_number
    FROM staged_faults WHERE target_table = 'order_headers'
),
checked AS (
    SELECT * REPLACE (coalesce(fault, CASE
        WHEN order_number IS NULL THEN 'null_key'
        WHEN customer_number IS NOT NULL
            AND customer_number NOT IN (SELECT customer_number FROM customers) THEN 'orphan'
        END) AS fault)
    FROM typed
),
loaded AS (
    SELECT DISTINCT ON (order_number) * EXCLUDE (fault)
    FROM checked ANTI JOIN order_headers USING (order_number) WHERE fault IS NULL ORDER BY row_id
)
SELECT row_id, coalesce(fault, if(loaded.row_id IS NULL, 'duplicate', 'loaded')) AS outcome,
       loaded.* EXCLUDE (row_id)
FROM checked LEFT JOIN loaded USING (row_id)
