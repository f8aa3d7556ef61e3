-- The five highest 2024 salaries of each department, ties kept.
-- uses: loaded_star
SELECT
    employee_id, full_name, job_title, job_category, department_id, department_name, region_name,
    salary,
    CAST(rank() OVER by_pay AS INT) AS salary_rank,
    currency
FROM loaded_star
WHERE year = 2024
WINDOW by_pay AS (PARTITION BY department_id ORDER BY salary DESC)
QUALIFY salary_rank <= 5
