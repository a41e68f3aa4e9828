SELECT
    customer_account_number,
    (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
        + row_number() OVER (ORDER BY customer_account_number) AS customer_key,
    min(load_date) AS first_load_date
FROM stg_sales
ANTI JOIN dim_customer USING (customer_account_number)
WHERE customer_account_number <> ''
GROUP BY customer_account_number
