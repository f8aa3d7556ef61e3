-- The five highest restated 2024 salaries of each department, converted after ranking.
-- uses: merged_star
SELECT
    employee_id, full_name, job_title, job_category, department_id, department_name, region_name,
    CAST(fact.salary * rate AS DECIMAL(14, 5)) AS salary,
    CAST(rank() OVER by_pay AS INT) AS salary_rank,
    'EUR' AS currency
FROM merged_star AS fact
WHERE year = 2024
WINDOW by_pay AS (PARTITION BY department_id ORDER BY fact.salary DESC)
QUALIFY salary_rank <= 5
