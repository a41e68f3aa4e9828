SELECT
    employee_key, employee_id, start_date AS changed_on, column_name,
    lag(new_value) OVER history AS old_value, new_value
FROM (
    SELECT * REPLACE (birth_date::VARCHAR AS birth_date, salary::VARCHAR AS salary)
    FROM dim_employee
) UNPIVOT INCLUDE NULLS (
    new_value FOR column_name
    IN (first_name, last_name, email, birth_date, salary, address_line, city, country)
)
WHERE employee_id IS NOT NULL
WINDOW history AS (PARTITION BY employee_id, column_name ORDER BY start_date, employee_key)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
