SELECT product_code, count(DISTINCT price_each) AS price_count, min(price_each) AS min_price,
       max(price_each) AS max_price, count(price_each) AS line_count, usual_price,
       count(*) FILTER (price_each <> usual_price) AS other_lines
FROM orderdetails JOIN (
    SELECT product_code, price_each AS usual_price FROM orderdetails WHERE price_each IS NOT NULL
    GROUP BY product_code, price_each
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, price_each) = 1
) USING (product_code)
GROUP BY product_code, usual_price
HAVING price_count > 1
