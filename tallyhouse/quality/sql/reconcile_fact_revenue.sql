SELECT date_key, sum(amount) AS line_revenue,
       sum(if(dim_customer.customer_key IS NULL, 0, amount)) AS city_revenue,
       sum(if(dim_office.office_key IS NULL, 0, amount)) AS office_revenue,
       sum(if(dim_product.product_key IS NULL, 0, amount)) AS product_revenue,
       product_revenue AS productline_revenue,
       line_revenue = city_revenue AND line_revenue = office_revenue
           AND line_revenue = product_revenue AS balanced
FROM sales
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_office USING (office_key)
LEFT JOIN dim_product USING (product_key)
GROUP BY date_key
