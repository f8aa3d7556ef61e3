-- Everyone's department, place and salary in EUR in 2024.
-- uses: loaded_star
SELECT
    year, department_id, department_name, full_name, job_title,
    CAST(salary * rate AS DECIMAL(14, 5)) AS yearly_salary,
    city, country_name, region_name, 'EUR' AS currency
FROM loaded_star
WHERE year = 2024
