-- Every staged text that is a valid amount, with its value.
SELECT DISTINCT text, try_cast(replace(trim(text, ' '), ',', '.') AS DECIMAL(10, 4)) AS value
FROM (SELECT unnest([sub_total, total_cost, tax_amount, freight_amount]) AS text FROM stg_sales)
WHERE regexp_full_match(text, ' *-?\d+(,\d{1,4})? *') AND value IS NOT NULL
