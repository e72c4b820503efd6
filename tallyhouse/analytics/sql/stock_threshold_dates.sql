SELECT product_key,
       min(date_key) FILTER (2 * (quantity_in_stock - sold) < quantity_in_stock) AS watch_date,
       min(date_key) FILTER (5 * (quantity_in_stock - sold) < quantity_in_stock) AS low_date,
       min(date_key) FILTER (sold >= quantity_in_stock) AS out_date
FROM dim_product LEFT JOIN (
    SELECT product_key, date_key,
           sum(quantity_ordered) OVER (PARTITION BY product_key ORDER BY date_key) AS sold
    FROM sales
) USING (product_key)
WHERE quantity_in_stock > 0
GROUP BY product_key
