WITH
debts AS (
    SELECT customer_key AS customer_number, date_key, sum(amount) AS order_total,
           sum(sum(amount)) OVER (PARTITION BY customer_key ORDER BY date_key, order_number) AS owed,
           max(date_key) OVER () - date_key AS age
    FROM sales GROUP BY order_number, customer_key, date_key HAVING sum(amount) > 0
),
receipts AS (
    SELECT customer_number, sum(amount) AS paid
    FROM payments WHERE amount > 0 AND payment_date IS NOT NULL GROUP BY customer_number
),
unsettled AS (
    SELECT *, least(order_total, owed - coalesce(paid, 0)) AS open_amount
    FROM debts LEFT JOIN receipts USING (customer_number) WHERE open_amount > 0
)
SELECT customer_number, count(*) AS open_orders, min(date_key) AS oldest_open_date,
       sum(open_amount) AS open_total,
       coalesce(sum(open_amount) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(open_amount) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(open_amount) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(open_amount) FILTER (age > 90), 0) AS days_over_90
FROM unsettled GROUP BY customer_number
