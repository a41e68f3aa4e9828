SELECT
    continent, country, date_trunc('month', order_date)::DATE AS order_month,
    count(*) AS order_count,
    sum(sub_total)::DECIMAL(28, 4) AS revenue,
    sum(total_cost)::DECIMAL(28, 4) AS cost,
    sum(sub_total - total_cost)::DECIMAL(28, 4) AS margin
FROM ${plans.upsert_resent_orders}
LEFT JOIN (
    SELECT DISTINCT ON (customer_account_number) * FROM dim_customer ORDER BY customer_key
) USING (customer_account_number)
GROUP BY ALL
