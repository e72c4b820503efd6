SELECT order_number, named_payments.customer_number AS payer_number, check_number,
       CASE WHEN check_number IS NULL THEN 'unpaid'
            WHEN order_number IS NULL THEN 'no_order'
            WHEN payment_date IS NULL OR order_date IS NULL THEN 'no_date'
            WHEN payment_date < order_date THEN 'early'
            WHEN payment_date > order_date THEN 'late' END AS finding,
       payment_date - order_date AS days_off
FROM named_payments FULL JOIN order_headers ON named = order_number
WHERE finding IS NOT NULL
