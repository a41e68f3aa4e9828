SELECT
    load_date,
    count(*) AS staged_rows,
    count(*) FILTER (error_column IS NULL) AS good_rows,
    count(*) FILTER (error_column = 'OrderDate') AS rejected_order_date,
    count(*) FILTER (error_column = 'ShipDate') AS rejected_ship_date,
    count(*) FILTER (error_column = 'SubTotal') AS rejected_sub_total,
    count(*) FILTER (error_column = 'TotalCost') AS rejected_total_cost,
    count(error_column) / count(*) AS reject_rate,
    coalesce(sum(amount), 0)::DECIMAL(28, 4) AS staged_amount,
    coalesce(sum(amount) FILTER (error_column IS NULL), 0)::DECIMAL(28, 4) AS good_amount,
    coalesce(sum(amount) FILTER (error_column IS NOT NULL), 0)::DECIMAL(28, 4) AS lost_amount
FROM ${plans.read_sales}
GROUP BY ALL
