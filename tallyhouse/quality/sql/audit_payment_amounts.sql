SELECT order_number, line_total, paid_total, paid_total - line_total AS difference,
       CASE WHEN paid_total IS NULL THEN 'unpaid' WHEN line_total IS NULL THEN 'no_lines'
            WHEN paid_total < line_total THEN 'short' ELSE 'over' END AS finding
FROM (
    SELECT order_number, coalesce(sum(quantity_ordered * price_each::DECIMAL(38, 2)), 0) AS line_total
    FROM orderdetails GROUP BY ALL
) FULL JOIN (
    SELECT named AS order_number, coalesce(sum(amount), 0) AS paid_total
    FROM named_payments WHERE named IS NOT NULL GROUP BY ALL
) USING (order_number)
WHERE line_total IS DISTINCT FROM paid_total
