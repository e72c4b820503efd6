SELECT product_key, remaining_stock, coalesce(units, 0)::BIGINT AS recent_units,
       CASE WHEN units > 0 THEN greatest(remaining_stock, 0) * 90 / units END AS days_of_cover,
       greatest(greatest(recent_units, 0) - remaining_stock, 0) AS reorder_units
FROM stock LEFT JOIN (
    SELECT product_key, sum(quantity_ordered) AS units FROM sales
    WHERE date_key > (SELECT max(date_key) - 90 FROM sales) GROUP BY product_key
) USING (product_key)
