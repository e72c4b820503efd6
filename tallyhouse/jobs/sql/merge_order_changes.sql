SELECT * FROM changed_order_details
