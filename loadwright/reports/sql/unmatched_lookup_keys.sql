SELECT
    lookup_name, key_value, count(*) AS row_count,
    min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM (
    SELECT 'customer_country' AS lookup_name, customer_country AS key_value, load_date
    FROM stg_sales ANTI JOIN stg_geography ON country_code IS NOT DISTINCT FROM customer_country
    UNION ALL
    SELECT 'country_code', e.country_code, load_date
    FROM stg_employees e
    ANTI JOIN stg_geography g ON g.country_code IS NOT DISTINCT FROM e.country_code
    UNION ALL
    SELECT 'customer_account_number', customer_account_number, load_date
    FROM stg_sales ANTI JOIN dim_customer USING (customer_account_number)
    UNION ALL
    SELECT 'employee_identifier', employee_identifier, load_date
    FROM stg_sales ANTI JOIN dim_employee ON employee_id = employee_identifier AND current_flag = 1
)
GROUP BY ALL
