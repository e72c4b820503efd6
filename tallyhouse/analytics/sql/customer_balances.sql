SELECT customer_number, coalesce(ordered, 0) AS ordered_total, coalesce(paid, 0) AS paid_total,
       ordered_total - paid_total AS balance, credit_limit, balance > credit_limit AS over_limit
FROM customers
LEFT JOIN (SELECT customer_key AS customer_number, sum(amount) AS ordered FROM sales GROUP BY ALL)
    USING (customer_number)
LEFT JOIN (SELECT customer_number, sum(amount) AS paid FROM payments GROUP BY ALL)
    USING (customer_number)
