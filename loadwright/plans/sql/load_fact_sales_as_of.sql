SELECT
    row_id, employee_identifier, ordered AS order_date, amount AS sub_total,
    employee_key, country AS employee_country,
    CASE
        WHEN coalesce(employee_identifier, '') = '' OR ordered IS NULL THEN 'no_input'
        WHEN NOT EXISTS (FROM dim_employee d WHERE d.employee_id = s.employee_identifier)
            THEN 'unknown_employee'
        WHEN employee_key IS NULL THEN 'no_version'
        ELSE 'matched'
    END AS outcome
FROM ${plans.read_sales} s
LEFT JOIN dim_employee
    ON employee_id = employee_identifier
    AND start_date <= ordered AND coalesce(end_date, 'infinity') >= ordered
WHERE error_column IS NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY start_date DESC, employee_key DESC) = 1
