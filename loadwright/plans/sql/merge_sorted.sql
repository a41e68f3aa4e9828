SELECT
    row_number() OVER (ORDER BY employee_id, effective_at, origin, salary, city) AS sort_position, *
FROM (
    SELECT employee_id, start_date::TIMESTAMP AS effective_at, 'dimension' AS origin, salary, city
    FROM dim_employee
    UNION ALL
    SELECT employee_id, loaded_at, 'pending', salary, city FROM ods_employees
)
