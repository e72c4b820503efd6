WITH
typed AS (
    SELECT row_id, fault, try_cast(given['customer_number'] AS BIGINT) AS customer_number,
           given['check_number'] AS check_number,
           try_cast(given['payment_date'] AS DATE) AS payment_date,
           try_cast(given['amount'] AS DECIMAL(10, 2)) AS amount
    FROM staged_faults WHERE target_table = 'payments'
),
checked AS (
    SELECT * REPLACE (coalesce(fault, CASE
        WHEN customer_number IS NULL OR check_number IS NULL THEN 'null_key'
        WHEN customer_number NOT IN (SELECT customer_number FROM customers) THEN 'orphan'
        END) AS fault)
    FROM typed
),
loaded AS (
    SELECT DISTINCT ON (customer_number, check_number) * EXCLUDE (fault)
    FROM checked ANTI JOIN payments USING (customer_number, check_number)
    WHERE fault IS NULL ORDER BY row_id
)
SELECT row_id, coalesce(fault, if(loaded.row_id IS NULL, 'duplicate', 'loaded')) AS outcome,
       loaded.* EXCLUDE (row_id)
FROM checked LEFT JOIN loaded USING (row_id)
