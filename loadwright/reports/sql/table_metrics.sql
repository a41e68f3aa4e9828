SELECT *, TIMESTAMP '2024-03-01 06:00:00' AS measurement_time
FROM (
    SELECT 'stg_sales' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_count
    FROM (SELECT * EXCLUDE (row_id) FROM stg_sales) t
    UNION ALL
    SELECT 'stg_employees', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (row_id) FROM stg_employees) t
    UNION ALL
    SELECT 'stg_geography', count(*), count(DISTINCT t) FROM stg_geography t
    UNION ALL
    SELECT 'ods_customers', count(*), count(DISTINCT t) FROM ods_customers t
    UNION ALL
    SELECT 'ods_employees', count(*), count(DISTINCT t) FROM ods_employees t
    UNION ALL
    SELECT 'dim_customer', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (customer_key) FROM dim_customer) t
    UNION ALL
    SELECT 'dim_employee', count(*), count(DISTINCT t)
    FROM (SELECT * EXCLUDE (employee_key) FROM dim_employee) t
)
