-- Staged employees with each value read on its own, and the first column that fails.
SELECT
    e.*,
    d.value AS born,
    regexp_replace(e.salary, '[$,]', '', 'g') AS bare_salary,
    CASE WHEN regexp_full_match(bare_salary, ' *-?\d+ *')
        THEN try_cast(bare_salary AS INT) END AS pay,
    CASE
        WHEN e.birth_date IS NOT NULL AND born IS NULL THEN 'BirthDate'
        WHEN e.salary IS NOT NULL AND pay IS NULL THEN 'Salary'
    END AS error_column
FROM stg_employees e
LEFT JOIN ${plans.valid_dates} d ON d.text = e.birth_date
