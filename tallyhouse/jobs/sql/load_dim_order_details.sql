SELECT * FROM dim_order_details
