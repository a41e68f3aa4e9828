SELECT
    order_number, customer_account_number, employee_identifier,
    ordered AS order_date, shipped AS ship_date, amount AS sub_total, cost AS total_cost,
    min(load_date) OVER (PARTITION BY order_number) AS first_load_date,
    load_date AS last_load_date
FROM ${plans.read_sales}
WHERE error_column IS NULL AND order_number <> ''
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date DESC, row_id DESC) = 1
