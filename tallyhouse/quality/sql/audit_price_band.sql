SELECT order_number, product_code, price_each, buy_price, msrp,
       if(price_each < buy_price, 'below_cost', 'above_list') AS finding
FROM orderdetails JOIN products USING (product_code)
WHERE price_each < buy_price OR price_each > msrp
