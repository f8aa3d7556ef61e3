-- The facts of 2015 and 2024 of the first and the last employee, and likewise department.
-- uses: merged_star
WITH answered AS (
    SELECT 'employee' AS route, *, 1.000 AS factor, currency AS unit
    FROM merged_star
    QUALIFY employee_id IN (min(employee_id) OVER (), max(employee_id) OVER ())
    UNION ALL
    SELECT 'department', *, rate, 'EUR'
    FROM merged_star
    QUALIFY department_id IN (min(department_id) OVER (), max(department_id) OVER ())
)
SELECT
    route, year, employee_id, full_name, job_title, job_category, department_id, department_name,
    city, country_name, region_name,
    CAST(salary * factor AS DECIMAL(14, 5)) AS yearly_salary,
    CAST(answered.bonus * factor AS DECIMAL(14, 5)) AS bonus,
    CAST(answered.total_compensation * factor AS DECIMAL(14, 5)) AS total_compensation,
    unit AS currency
FROM answered
WHERE year IN (2015, 2024)
