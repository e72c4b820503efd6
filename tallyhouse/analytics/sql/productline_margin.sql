SELECT product_line, year, sum(amount) AS revenue,
       sum(quantity_ordered * buy_price::DECIMAL(38, 2)) AS cost,
       sum(quantity_ordered * msrp::DECIMAL(38, 2)) AS list_value, revenue - cost AS margin,
       margin::DOUBLE / nullif(revenue, 0) AS margin_rate,
       (list_value - revenue)::DOUBLE / nullif(list_value, 0) AS discount_rate
FROM product_sales GROUP BY product_line, year
