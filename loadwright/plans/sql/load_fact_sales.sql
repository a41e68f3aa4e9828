SELECT
    row_id, load_date, order_number,
    (
        SELECT min(customer_key) FROM dim_customer c
        WHERE c.customer_account_number = s.customer_account_number
    ) AS customer_key,
    (
        SELECT min(employee_key) FROM dim_employee
        WHERE employee_id = s.employee_identifier AND current_flag = 1
    ) AS employee_key,
    ordered AS order_date, shipped AS ship_date, amount AS sub_total, cost AS total_cost
FROM ${plans.read_sales} s
WHERE error_column IS NULL
