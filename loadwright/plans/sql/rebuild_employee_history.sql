WITH states AS (
    SELECT *, (first_name, last_name, address_line, city, country_code, born, pay) AS state
    FROM ${plans.read_employees}
    WHERE employee_id IS NOT NULL AND error_column IS NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_id, load_date)
), starts AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY load_date)
)
SELECT
    employee_id, first_name, last_name, address_line, city, country_code,
    born AS birth_date, pay AS salary,
    (lead(load_date) OVER later IS NULL)::INT AS current_flag,
    load_date AS start_date,
    lead(load_date) OVER later - 1 AS end_date
FROM starts
WINDOW later AS (PARTITION BY employee_id ORDER BY load_date)
