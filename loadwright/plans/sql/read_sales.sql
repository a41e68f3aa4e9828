-- Staged sales with each value read on its own, and the first column that fails.
WITH dates AS ${plans.valid_dates}, amounts AS ${plans.valid_amounts}
SELECT
    s.*, o.value AS ordered, h.value AS shipped, t.value AS amount, c.value AS cost,
    CASE
        WHEN s.order_date IS NOT NULL AND o.value IS NULL THEN 'OrderDate'
        WHEN s.ship_date IS NOT NULL AND h.value IS NULL THEN 'ShipDate'
        WHEN s.sub_total IS NOT NULL AND t.value IS NULL THEN 'SubTotal'
        WHEN s.total_cost IS NOT NULL AND c.value IS NULL THEN 'TotalCost'
    END AS error_column
FROM stg_sales s
LEFT JOIN dates o ON o.text = s.order_date
LEFT JOIN dates h ON h.text = s.ship_date
LEFT JOIN amounts t ON t.text = s.sub_total
LEFT JOIN amounts c ON c.text = s.total_cost
