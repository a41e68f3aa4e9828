SELECT
    row_number() OVER (
        ORDER BY customer_account_number, ordered DESC NULLS LAST, amount DESC NULLS LAST, row_id
    ) AS sort_position,
    row_id, customer_account_number, ordered AS order_date, amount AS sub_total
FROM ${plans.read_sales}
