SELECT
    load_date::TIMESTAMP AS error_date, 'ODS - Employees' AS error_package,
    'DFT - Load ODS Employees' AS error_task, error_column, error_message
FROM ${plans.cleanse_employees}
WHERE error_column IS NOT NULL
UNION ALL
SELECT load_date::TIMESTAMP, 'ODS - Sales', 'DFT - Load Sales', error_column, error_message
FROM ${plans.cleanse_sales}
WHERE error_column IS NOT NULL
