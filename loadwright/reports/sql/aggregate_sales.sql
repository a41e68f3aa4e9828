SELECT
    customer_account_number,
    count(*) AS line_count,
    count(DISTINCT order_number) AS order_count,
    sum(amount)::DECIMAL(28, 4) AS total_amount,
    sum(amount)::DOUBLE / count(amount) AS average_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    min(ordered) AS first_order_date,
    max(ordered) AS last_order_date
FROM ${plans.read_sales}
WHERE error_column IS NULL
GROUP BY ALL
