SELECT product_line, status, count(*) AS product_count,
       sum(remaining_stock)::BIGINT AS remaining_units, sum(remaining_value) AS remaining_value
FROM stock GROUP BY ALL
