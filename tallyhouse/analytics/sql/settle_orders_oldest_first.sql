WITH
debts AS (
    SELECT order_number, customer_key, sum(amount) AS order_total,
           sum(sum(amount)) OVER (PARTITION BY customer_key ORDER BY date_key, order_number) AS owed
    FROM sales GROUP BY order_number, customer_key, date_key HAVING sum(amount) > 0
),
receipts AS (
    SELECT customer_number AS customer_key, payment_date,
           sum(sum(amount)) OVER (PARTITION BY customer_number ORDER BY payment_date) AS paid
    FROM payments WHERE amount > 0 AND payment_date IS NOT NULL
    GROUP BY customer_number, payment_date
)
SELECT order_number, customer_key AS customer_number, order_total,
       least(order_total, greatest(owed - coalesce(max(paid), 0), 0)) AS open_amount,
       min(payment_date) FILTER (paid >= owed) AS settled_date
FROM debts LEFT JOIN receipts USING (customer_key)
GROUP BY order_number, customer_key, order_total, owed
