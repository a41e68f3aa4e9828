-- Finds the version in force on every single day of 2020 to 2024, and joins up runs of days.
WITH days AS (
    SELECT DISTINCT ON (employee_id, day) employee_key, day
    FROM (SELECT DATE '2020-01-01' + n::INT AS day FROM range(1827) t(n))
    JOIN dim_employee ON day BETWEEN start_date AND coalesce(end_date, 'infinity')
    WHERE employee_id IS NOT NULL
    ORDER BY start_date DESC, employee_key DESC
), runs AS (
    SELECT employee_key, min(day) AS first_day, nullif(max(day), DATE '2024-12-31') AS last_day
    FROM (
        SELECT *, day - row_number() OVER (PARTITION BY employee_key ORDER BY day)::INT AS run
        FROM days
    )
    GROUP BY employee_key, run
), pieces AS (
    SELECT *, first_day = min(first_day) OVER (PARTITION BY employee_key) AS is_first FROM runs
)
SELECT
    if(
        is_first,
        employee_key,
        (SELECT max(employee_key) FROM dim_employee)
            + row_number() OVER (PARTITION BY is_first ORDER BY employee_key, first_day)
    ) AS employee_key,
    employee_key AS opening_key,
    d.* EXCLUDE (employee_key, current_flag, start_date, end_date),
    (last_day IS NULL)::INT AS current_flag, first_day AS start_date, last_day AS end_date
FROM dim_employee d JOIN pieces USING (employee_key)
UNION ALL
SELECT employee_key, * FROM dim_employee WHERE employee_id IS NULL
