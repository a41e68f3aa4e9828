SELECT *, count(fault) OVER (PARTITION BY load_date) = 0 AS load_ok
FROM (
    SELECT
        c.*, country, continent,
        CASE
            WHEN known IS NULL THEN 'unknown_country'
            WHEN length(customer_account_number) > 10 OR length(address) > 100
                OR greatest(length(first_name), length(last_name), length(city)) > 50
                OR greatest(length(country), length(continent)) > 50 THEN 'too_wide'
        END AS fault
    FROM (
        SELECT DISTINCT
            load_date, customer_account_number, customer_first_name AS first_name,
            customer_last_name AS last_name, customer_addr AS address, customer_city AS city,
            customer_country AS country_code
        FROM stg_sales
    ) c
    LEFT JOIN ${plans.countries} ON code IS NOT DISTINCT FROM country_code
)
