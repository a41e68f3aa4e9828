SELECT
    o.loaded_at, o.* EXCLUDE (loaded_at),
    CASE
        WHEN count(d.customer_key) = 0 THEN 'new'
        WHEN bool_or(
            [o.first_name, o.last_name, o.address, o.city, o.country, o.continent]
            IS NOT DISTINCT FROM
            [d.first_name, d.last_name, d.address, d.city, d.country, d.continent]
        ) THEN 'unchanged'
        ELSE 'changed'
    END AS change_type,
    min(d.customer_key) AS customer_key
FROM ods_customers o
LEFT JOIN dim_customer d ON d.customer_account_number = o.customer_account_number
WHERE o.customer_account_number IS NOT NULL
GROUP BY ALL
