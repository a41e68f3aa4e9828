SELECT load_date, count(*) AS row_count, distinct_count, count(error_column) AS rejected_rows
FROM ${plans.read_sales}
JOIN (
    SELECT load_date, count(*) AS distinct_count
    FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM stg_sales)
    GROUP BY ALL
) USING (load_date)
GROUP BY ALL
