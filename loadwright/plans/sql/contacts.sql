SELECT
    customer_account_number AS contact_id, first_name, last_name, NULL::VARCHAR AS email,
    address, city, country, continent, NULL::TIMESTAMP AS loaded_at
FROM dim_customer
UNION ALL
SELECT
    customer_account_number, first_name, last_name, NULL,
    address, city, country, continent, loaded_at
FROM ods_customers
UNION ALL
SELECT employee_id, first_name, last_name, email, address_line, city, country, NULL, loaded_at
FROM ods_employees
