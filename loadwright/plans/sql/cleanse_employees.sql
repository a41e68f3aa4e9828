SELECT *, count(fault) OVER (PARTITION BY load_date) = 0 AS load_ok
FROM (
    SELECT
        row_id, load_date, employee_id, first_name, last_name,
        first_name || '.' || last_name || '@example.com' AS email,
        CASE WHEN error_column IS NULL THEN born END AS birth_date,
        CASE WHEN error_column IS NULL THEN pay END AS salary,
        address_line, city, country, error_column,
        CASE error_column
            WHEN 'BirthDate' THEN 'The value ' || e.birth_date || ' is not a correct date'
            WHEN 'Salary' THEN 'The value ' || bare_salary || ' is not a valid integer'
        END AS error_message,
        CASE
            WHEN known IS NULL THEN 'unknown_country'
            WHEN error_column IS NOT NULL THEN NULL
            WHEN length(employee_id) > 10 OR length(email) > 110 OR length(address_line) > 100
                OR greatest(length(first_name), length(last_name)) > 50
                OR greatest(length(city), length(country)) > 50 THEN 'too_wide'
        END AS fault
    FROM ${plans.read_employees} e
    LEFT JOIN ${plans.countries} ON code IS NOT DISTINCT FROM country_code
)
