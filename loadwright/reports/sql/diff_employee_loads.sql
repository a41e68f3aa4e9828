WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no
    FROM (SELECT DISTINCT load_date FROM stg_employees)
), sheets AS (
    SELECT DISTINCT ON (load_no, employee_id) *
    FROM ${plans.read_employees} JOIN loads USING (load_date)
    WHERE employee_id IS NOT NULL
    ORDER BY row_id DESC
), compared AS (
    SELECT
        coalesce(b.load_no, a.load_no + 1) AS load_no,
        coalesce(a.employee_id, b.employee_id) AS employee_id,
        CASE WHEN a.row_id IS NULL THEN 'added' WHEN b.row_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        [name FOR name IN [
            CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
            CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
            CASE WHEN a.address_line IS DISTINCT FROM b.address_line THEN 'address_line' END,
            CASE WHEN a.city IS DISTINCT FROM b.city THEN 'city' END,
            CASE WHEN a.country_code IS DISTINCT FROM b.country_code THEN 'country_code' END,
            CASE WHEN coalesce(a.born <> b.born, a.birth_date IS DISTINCT FROM b.birth_date)
                THEN 'birth_date' END,
            CASE WHEN coalesce(a.pay <> b.pay, a.salary IS DISTINCT FROM b.salary) THEN 'salary' END
        ] IF name IS NOT NULL] AS differences
    FROM sheets a
    FULL JOIN sheets b ON a.employee_id = b.employee_id AND a.load_no + 1 = b.load_no
)
SELECT
    load_date, employee_id, change_type,
    CASE WHEN change_type = 'changed' THEN differences ELSE [] END AS changed_columns
FROM compared JOIN loads USING (load_no)
WHERE change_type <> 'changed' OR len(differences) > 0
