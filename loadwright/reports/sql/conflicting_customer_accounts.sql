SELECT
    load_date, customer_account_number,
    count(DISTINCT [
        customer_first_name, customer_last_name, customer_addr, customer_city, customer_country
    ]) AS variants,
    count(*) AS line_count,
    [name FOR name IN [
        CASE WHEN count(DISTINCT [customer_first_name]) > 1 THEN 'customer_first_name' END,
        CASE WHEN count(DISTINCT [customer_last_name]) > 1 THEN 'customer_last_name' END,
        CASE WHEN count(DISTINCT [customer_addr]) > 1 THEN 'customer_addr' END,
        CASE WHEN count(DISTINCT [customer_city]) > 1 THEN 'customer_city' END,
        CASE WHEN count(DISTINCT [customer_country]) > 1 THEN 'customer_country' END
    ] IF name IS NOT NULL] AS conflicting_columns
FROM stg_sales
WHERE customer_account_number <> ''
GROUP BY load_date, customer_account_number
HAVING variants > 1
