WITH checked AS (
    SELECT
        load_date, row_id, column_name, content,
        content IS NOT NULL AND CASE
            WHEN column_name LIKE '%date'
                THEN content NOT IN (SELECT text FROM ${plans.valid_dates})
            WHEN column_name = 'customer_account_number' THEN length(content) > 10
            WHEN column_name LIKE '%name' THEN length(content) > 50
            WHEN column_name = 'customer_addr' THEN length(content) > 100
            ELSE content NOT IN (SELECT text FROM ${plans.valid_amounts})
        END AS fails
    FROM stg_sales UNPIVOT INCLUDE NULLS (
        content FOR column_name IN (
            order_date, ship_date, sub_total, total_cost, tax_amount, freight_amount,
            customer_account_number, customer_first_name, customer_last_name, customer_addr
        )
    )
)
SELECT
    load_date, column_name,
    count(*) AS checked_rows,
    count(*) FILTER (fails) AS failed_rows,
    min(row_id) FILTER (fails) AS first_row_id,
    arg_min(content, row_id) FILTER (fails) AS first_bad_value,
    NOT bool_or(fails) AS convertible
FROM checked
GROUP BY ALL
