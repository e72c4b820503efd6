WITH filled AS (
    SELECT 'dim_product' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM candidate_products
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM candidate_customers
    UNION ALL BY NAME
    SELECT 'dim_office' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM candidate_offices
    UNION ALL BY NAME
    SELECT 'dim_order_details' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM candidate_lines
)
SELECT table_name, column_name, row_count, row_count - non_null AS null_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null)
