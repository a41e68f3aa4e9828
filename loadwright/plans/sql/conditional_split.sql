SELECT
    row_id, amount,
    CASE
        WHEN sub_total IS NOT NULL AND amount IS NULL THEN 'unreadable'
        WHEN amount < 0 THEN 'credit'
        WHEN amount >= 5000 THEN 'large'
        WHEN employee_identifier = '' THEN 'unassigned'
        ELSE 'regular'
    END AS route
FROM ${plans.read_sales}
