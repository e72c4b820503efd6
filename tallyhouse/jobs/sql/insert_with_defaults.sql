FROM (
    SELECT product_code AS product_key, product_name, product_line, 0 AS quantity_in_stock,
           buy_price, 0::DECIMAL(10, 2) AS msrp, 0::BIGINT AS total_ordered,
           0::BIGINT AS remaining_stock, 0::DECIMAL(38, 2) AS remaining_value, 'Healthy' AS status
    FROM products
) WHERE COLUMNS(*) IS NOT NULL
