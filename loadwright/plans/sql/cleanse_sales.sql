SELECT
    row_id, load_date, order_number, customer_account_number, employee_identifier,
    CASE WHEN error_column IS NULL THEN ordered::TIMESTAMP END AS order_date,
    CASE WHEN error_column IS NULL THEN shipped::TIMESTAMP END AS ship_date,
    CASE WHEN error_column IS NULL THEN amount END AS sub_total,
    CASE WHEN error_column IS NULL THEN cost END AS total_cost,
    error_column,
    'The value ' || CASE error_column
        WHEN 'OrderDate' THEN s.order_date || ' is not a correct date format'
        WHEN 'ShipDate' THEN s.ship_date || ' is not a correct date format'
        WHEN 'SubTotal' THEN s.sub_total || ' is not a valid number'
        WHEN 'TotalCost' THEN s.total_cost || ' is not a valid number'
    END AS error_message
FROM ${plans.read_sales} s
