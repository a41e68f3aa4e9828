SELECT
    row_id,
    [name FOR name IN [
        CASE WHEN coalesce(customer_account_number, '') = '' THEN 'account_present' END,
        CASE WHEN ordered IS NULL THEN 'order_date_valid' END,
        CASE WHEN (shipped >= ordered) IS NOT TRUE THEN 'ships_after_order' END,
        CASE WHEN (amount > 0) IS NOT TRUE THEN 'sub_total_positive' END,
        CASE WHEN (cost <= amount) IS NOT TRUE THEN 'cost_within_total' END
    ] IF name IS NOT NULL] AS violations
FROM ${plans.read_sales}
