WITH cells AS (
    SELECT
        *, column_name IN ('sub_total', 'total_cost', 'tax_amount', 'freight_amount') AS is_amount
    FROM stg_sales
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (row_id, load_date))))
)
SELECT
    column_name,
    count(content) AS value_count,
    count(*) FILTER (content IS NULL) AS null_count,
    count(*) FILTER (content = '') AS empty_count,
    min(content) AS min_text,
    max(content) AS max_text,
    max(length(content))::INT AS max_length,
    CASE WHEN is_amount THEN count(value) END AS number_count,
    avg(value) AS mean,
    stddev_samp(value) AS std_dev
FROM cells
LEFT JOIN ${plans.valid_amounts} ON text = CASE WHEN is_amount THEN content END
GROUP BY column_name, is_amount
