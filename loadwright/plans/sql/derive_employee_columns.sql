SELECT
    employee_id, loaded_at,
    CASE
        WHEN salary IS NULL THEN 'unknown'
        WHEN salary < 50000 THEN 'low'
        WHEN salary < 100000 THEN 'middle'
        ELSE 'high'
    END AS salary_band,
    left(last_name, 3) AS name_prefix,
    year(birth_date)::INT AS birth_year,
    quarter(birth_date)::INT AS birth_quarter,
    strftime(birth_date, '%d/%m/%Y') AS birth_text,
    salary::VARCHAR AS salary_text,
    coalesce(city, country, 'unknown') AS place,
    email IS NULL AS email_missing
FROM ods_employees
