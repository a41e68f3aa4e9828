SELECT month_end, country, count(*) AS headcount, sum(salary)::BIGINT AS total_salary
FROM (
    SELECT DISTINCT ON (month_end, employee_id) *
    FROM (SELECT last_day(DATE '2020-01-01' + to_months(n::INT)) AS month_end FROM range(48) t(n))
    JOIN dim_employee ON month_end BETWEEN start_date AND coalesce(end_date, 'infinity')
    WHERE employee_id IS NOT NULL
    ORDER BY start_date DESC, employee_key DESC
)
GROUP BY ALL
