WITH versions AS (
    SELECT
        *,
        coalesce(end_date < start_date, false) AS inverted,
        count(*) FILTER (current_flag = 1) OVER (PARTITION BY employee_id) AS currents,
        row_number() OVER (PARTITION BY employee_id ORDER BY start_date DESC, employee_key DESC) = 1
            AS is_last
    FROM dim_employee
    WHERE employee_id IS NOT NULL
), compared AS (
    SELECT *, max(coalesce(end_date, 'infinity')) OVER earlier AS reach
    FROM versions
    WHERE NOT inverted
    WINDOW earlier AS (
        PARTITION BY employee_id ORDER BY start_date, employee_key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT employee_key, employee_id, 'inverted' AS defect FROM versions WHERE inverted
UNION ALL
SELECT employee_key, employee_id, 'flag_mismatch' FROM versions
WHERE (current_flag = 1) = (end_date IS NOT NULL)
UNION ALL
SELECT employee_key, employee_id, 'several_current' FROM versions
WHERE current_flag = 1 AND currents > 1
UNION ALL
SELECT employee_key, employee_id, 'no_current' FROM versions WHERE is_last AND currents = 0
UNION ALL
SELECT employee_key, employee_id, 'overlap' FROM compared WHERE reach >= start_date
UNION ALL
SELECT employee_key, employee_id, 'gap' FROM compared WHERE reach < start_date - 1
