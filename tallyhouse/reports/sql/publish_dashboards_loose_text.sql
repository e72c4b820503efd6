WITH
named AS (
    SELECT 'city_sales' AS section, 15 AS most, city AS name, country AS parent, true AS by_country,
           date_key, amount, annual, "semi", quarterly
    FROM customer_sales
    UNION ALL BY NAME
    SELECT 'office_sales' AS section, office_key AS code, country AS parent, true AS by_country,
           date_key, amount, annual, "semi", quarterly
    FROM office_sales
    UNION ALL BY NAME
    SELECT 'product_sales' AS section, 8 AS most, product_name AS name, product_line AS parent,
           date_key, amount, annual, "semi", quarterly
    FROM product_sales
    UNION ALL BY NAME
    SELECT 'productline_sales' AS section, product_line AS parent,
           date_key, amount, annual, "semi", quarterly
    FROM product_sales),
listed AS (
    SELECT request_id, section, sum(amount) AS revenue
    FROM requests JOIN named ON date_key BETWEEN first_day AND last_day
    WHERE by_country IS NULL OR only_country IS NULL
       OR lower(strip_accents(rtrim(only_country, ' '))) = lower(strip_accents(rtrim(parent, ' ')))
    GROUP BY request_id, section, most, code,
             lower(strip_accents(rtrim(name, ' '))), lower(strip_accents(rtrim(parent, ' '))),
             CASE view_name WHEN 'quarterly' THEN quarterly WHEN 'semi' THEN "semi" ELSE annual END
    QUALIFY most IS NULL OR row_number() OVER (PARTITION BY request_id, section ORDER BY revenue DESC) <= most)
SELECT request_id, section, count(revenue) AS entries, coalesce(sum(revenue), 0) AS revenue
FROM (
    SELECT request_id, unnest(['city_sales', 'office_sales', 'product_sales', 'productline_sales']) AS section
    FROM requests
) LEFT JOIN listed USING (request_id, section)
GROUP BY ALL
UNION ALL
SELECT request_id, 'countries',
       (SELECT count(DISTINCT lower(strip_accents(rtrim(country, ' ')))) FROM dim_customer), NULL
FROM requests
