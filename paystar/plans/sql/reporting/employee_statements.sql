-- Every fact with its three amounts in EUR.
-- uses: loaded_star
SELECT
    year, employee_id, full_name, job_title, job_category,
    country_name, region_name, department_name,
    CAST(salary * rate AS DECIMAL(14, 5)) AS yearly_salary,
    CAST(bonus * rate AS DECIMAL(14, 5)) AS bonus,
    CAST(total_compensation * rate AS DECIMAL(14, 5)) AS total_compensation,
    'EUR' AS currency
FROM loaded_star
