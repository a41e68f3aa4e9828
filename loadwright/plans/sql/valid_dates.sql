-- Every staged text that is a valid date, with its value.
SELECT text, value
FROM (
    SELECT text, try_strptime(trim(text, ' '), ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS value
    FROM (
        SELECT unnest([order_date, ship_date]) AS text FROM stg_sales
        UNION
        SELECT birth_date FROM stg_employees
    )
    WHERE regexp_full_match(text, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *')
)
WHERE value >= DATE '0001-01-01'
