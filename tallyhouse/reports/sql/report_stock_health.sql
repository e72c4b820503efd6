SELECT row_number() OVER (ORDER BY remaining_stock DESC, product_key) AS place, * FROM stock
