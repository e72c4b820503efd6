WITH RECURSIVE
links AS (
    SELECT a.customer_number AS here, b.customer_number AS there
    FROM customers a JOIN customers b USING (phone) WHERE phone <> ''
    UNION
    SELECT a.customer_number, b.customer_number
    FROM customers a JOIN customers b USING (customer_name, postal_code)
    WHERE customer_name <> '' AND postal_code <> ''
),
reachable (customer_number, other) AS (
    SELECT customer_number, customer_number FROM customers
    UNION
    SELECT customer_number, there FROM reachable JOIN links ON here = other
)
SELECT customer_number, min(other) AS group_number, count(*) AS group_size
FROM reachable GROUP BY ALL
