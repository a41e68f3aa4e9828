WITH sales AS (
    SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY load_date, row_id) AS place
    FROM ${plans.cleanse_sales}
    WHERE order_number != ''
), last_rejects AS (
    SELECT *, count(*) OVER own AS rejected_rows, min(load_date) OVER own AS first_rejected_on
    FROM sales
    WHERE error_column IS NOT NULL
    WINDOW own AS (PARTITION BY order_number)
    QUALIFY place = max(place) OVER own
), followed AS (
    SELECT r.*, min(g.load_date) FILTER (g.place > r.place) AS corrected_on, count(g.place) AS good
    FROM last_rejects r
    LEFT JOIN sales g ON g.order_number = r.order_number AND g.error_column IS NULL
    GROUP BY ALL
)
SELECT
    order_number,
    CASE WHEN corrected_on IS NOT NULL THEN 'corrected' WHEN good > 0 THEN 'stale' ELSE 'missing' END
        AS status,
    rejected_rows, first_rejected_on, row_id AS last_row_id, error_column, error_message, corrected_on,
    coalesce(corrected_on, (SELECT max(load_date) FROM stg_sales)) - first_rejected_on AS days_open
FROM followed
