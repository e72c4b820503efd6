-- The warehouse over the operational tables. Every other statement builds on these definitions.
WITH
dim_date AS (
    SELECT date_key, year(date_key) AS year, quarter(date_key) AS quarter,
           (quarter(date_key) + 1) // 2 AS half_year, month(date_key) AS month,
           monthname(date_key) AS month_name,
           'Q' || quarter || ' ' || year AS quarter_label,
           'H' || half_year || ' ' || year AS half_label
    FROM (SELECT order_date AS date_key FROM order_headers UNION SELECT payment_date FROM payments)
    WHERE date_key IS NOT NULL
),
candidate_products AS (
    SELECT product_code AS product_key, product_name, product_line,
           quantity_in_stock::INTEGER AS quantity_in_stock, buy_price, msrp
    FROM products
),
candidate_customers AS (
    SELECT customer_number AS customer_key, customer_name, city, country, office_code AS office_key
    FROM customers LEFT JOIN employees ON employee_number = sales_rep_employee_number
),
candidate_offices AS (SELECT office_code AS office_key, city, country FROM offices),
candidate_lines AS (
    SELECT order_number, customer_number AS customer_key, order_date AS date_key,
           product_code AS product_key, quantity_ordered, price_each
    FROM orderdetails JOIN order_headers USING (order_number)
),
dim_product AS (FROM candidate_products WHERE COLUMNS(*) IS NOT NULL),
dim_customer AS (FROM candidate_customers WHERE COLUMNS(*) IS NOT NULL),
dim_office AS (FROM candidate_offices WHERE COLUMNS(*) IS NOT NULL),
dim_order_details AS (FROM candidate_lines WHERE COLUMNS(*) IS NOT NULL),

-- Order lines with their revenue and periods, alone and with each dimension.
sales AS (
    SELECT *, quantity_ordered * price_each::DECIMAL(38, 2) AS amount, year(date_key) AS year,
           year::VARCHAR AS annual,
           year || ' H' || (quarter(date_key) + 1) // 2 AS semi,
           year || ' Q' || quarter(date_key) AS quarterly
    FROM dim_order_details
),
customer_sales AS (FROM sales JOIN dim_customer USING (customer_key)),
product_sales AS (FROM sales JOIN dim_product USING (product_key)),
office_sales AS (
    FROM (SELECT * EXCLUDE (city, country) FROM customer_sales) JOIN dim_office USING (office_key)
),
stock AS (
    SELECT dim_product.*, coalesce(units, 0)::BIGINT AS total_ordered,
           quantity_in_stock - total_ordered AS remaining_stock,
           remaining_stock * buy_price AS remaining_value,
           CASE WHEN remaining_stock <= 0 THEN 'Out of Stock'
                WHEN quantity_in_stock = 0 THEN 'Healthy'
                WHEN quantity_in_stock < 0 OR 5 * remaining_stock < quantity_in_stock THEN 'Low Stock'
                WHEN 2 * remaining_stock < quantity_in_stock THEN 'Watch out'
                ELSE 'Healthy' END AS status
    FROM dim_product
    LEFT JOIN (SELECT product_key, sum(quantity_ordered) AS units FROM sales GROUP BY ALL)
        USING (product_key)
),

-- The change logs' winners, and the dimensions once they have taken effect.
order_winners AS (
    SELECT DISTINCT ON (order_number) * FROM order_changes ORDER BY changed_at DESC, change_id DESC
),
winner_lines AS (
    SELECT order_number, customer_number, order_date, unnest(order_lines, recursive := true)
    FROM order_winners WHERE NOT is_deleted
),
changed_order_details AS (
    FROM dim_order_details ANTI JOIN order_winners USING (order_number)
    UNION ALL
    FROM winner_lines WHERE COLUMNS(*) IS NOT NULL
),
changed_sales AS (
    SELECT *, quantity_ordered * price_each::DECIMAL(38, 2) AS amount FROM changed_order_details
),
customer_winners AS (
    SELECT DISTINCT ON (customer_number) * FROM customer_changes
    ORDER BY changed_at DESC, change_id DESC
),
changed_customers AS (
    SELECT *, NULL::BIGINT AS change_id
    FROM dim_customer ANTI JOIN customer_winners ON customer_number = customer_key
    UNION ALL
    FROM (
        SELECT customer_number, customer_name, city, country, office_code, change_id
        FROM customer_winners JOIN employees ON employee_number = sales_rep_employee_number
        WHERE NOT is_deleted
    ) WHERE COLUMNS(*) IS NOT NULL
),

named_payments AS (
    SELECT *, CASE WHEN regexp_full_match(check_number, 'CHK-[0-9]{1,18}')
                   THEN check_number[5:]::BIGINT END AS named
    FROM payments
),

-- Saved requests. A bound is null if it is malformed, and infinite if there is no date filter.
requests AS (
    SELECT request_id, view_name, nullif(nullif(country, ''), 'all') AS only_country,
           coalesce(date_from <> '' AND date_to <> '', false) AS dated,
           CASE WHEN NOT dated THEN DATE '-infinity'
                WHEN try_cast(date_from AS DATE)::VARCHAR = date_from AND length(date_from) = 10
                THEN try_cast(date_from AS DATE) END AS first_day,
           CASE WHEN NOT dated THEN DATE 'infinity'
                WHEN try_cast(date_to AS DATE)::VARCHAR = date_to AND length(date_to) = 10
                THEN try_cast(date_to AS DATE) END AS last_day
    FROM report_requests
),

-- Staged rows, value by value, beside the column that each value is meant for.
target_columns AS (
    SELECT table_name AS target_table, column_name, ordinal_position, data_type,
           CASE WHEN column_name IN ('status', 'postal_code', 'product_code') THEN 15
                WHEN column_name <> 'comments' THEN 50 END AS max_length
    FROM information_schema.columns
    WHERE table_name IN ('customers', 'order_headers', 'orderdetails', 'payments')
),
staged AS (
    SELECT row_id, target_table, field_values, coalesce(column_list, in_order) AS names
    FROM staged_rows JOIN (
        SELECT target_table, list(column_name ORDER BY ordinal_position) AS in_order
        FROM target_columns GROUP BY ALL
    ) USING (target_table)
),
staged_values AS (
    FROM (
        SELECT row_id, target_table, unnest(names) AS column_name, unnest(field_values) AS given,
               generate_subscripts(names, 1) AS field_number
        FROM staged
    ) JOIN target_columns USING (target_table, column_name)
),
staged_faults AS (
    SELECT row_id, target_table, given,
           CASE WHEN field_values IS NULL OR len(field_values) <> len(names)
                     OR len(names) <> coalesce(known, 0) THEN 'shape'
                WHEN NOT readable THEN 'value' END AS fault
    FROM staged LEFT JOIN (
        SELECT row_id, count(*) AS known, map(list(column_name), list(given)) AS given,
               bool_and(given IS NULL OR CASE data_type
                   WHEN 'VARCHAR' THEN coalesce(length(given) <= max_length, true)
                   WHEN 'DATE' THEN regexp_full_match(given, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                       AND try_cast(given AS DATE) IS NOT NULL
                   WHEN 'DECIMAL(10,2)' THEN regexp_full_match(given, '-?[0-9]{1,8}(\.[0-9]{1,2})?')
                   ELSE regexp_full_match(given, '-?[0-9]+') AND CASE data_type
                       WHEN 'BIGINT' THEN try_cast(given AS BIGINT)
                       WHEN 'INTEGER' THEN try_cast(given AS INTEGER)
                       WHEN 'SMALLINT' THEN try_cast(given AS SMALLINT) END IS NOT NULL
               END) AS readable
        FROM (SELECT DISTINCT ON (row_id, column_name) * FROM staged_values) GROUP BY row_id
    ) USING (row_id)
)
