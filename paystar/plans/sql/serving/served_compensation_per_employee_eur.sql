-- Every employee's restated 2024 compensation in EUR, ordered by the local amount.
-- uses: merged_star
SELECT
    year, employee_id, full_name, job_title, job_category, department_id, department_name,
    region_name,
    CAST(fact.total_compensation * rate AS DECIMAL(14, 5)) AS total_compensation,
    'EUR' AS currency
FROM merged_star AS fact
WHERE year = 2024
ORDER BY fact.total_compensation DESC NULLS LAST, employee_id
