-- Every employee's compensation in 2024, in local currency.
-- uses: loaded_star
SELECT
    year, employee_id, full_name, job_title, job_category, department_id, department_name,
    region_name, total_compensation, currency
FROM loaded_star
WHERE year = 2024
ORDER BY total_compensation DESC NULLS LAST, employee_id
