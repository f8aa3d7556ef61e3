-- The company's staff in 2023, in local currency.
-- uses: loaded_star
SELECT
    year, full_name, job_title, salary AS yearly_salary, department_name,
    city, country_name, region_name, currency
FROM loaded_star
WHERE year = 2023
