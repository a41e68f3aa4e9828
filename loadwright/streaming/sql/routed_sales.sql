SELECT
    row_id, load_date, CASE WHEN error_column IS NULL THEN 'good' ELSE 'rejected' END AS route,
    * EXCLUDE (row_id, load_date, error_message)
FROM ${plans.cleanse_sales}
