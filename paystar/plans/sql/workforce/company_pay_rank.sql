-- Everyone's 2024 compensation in EUR, ranked in the company and in the job category.
-- uses: loaded_star
SELECT
    employee_id,
    job_category,
    CAST(total_compensation * rate AS DECIMAL(14, 5)) AS total_eur,
    rank() OVER (ORDER BY total_compensation * rate DESC) AS company_rank,
    rank() OVER (PARTITION BY job_category ORDER BY total_compensation * rate DESC) AS category_rank
FROM loaded_star
WHERE year = 2024 AND total_compensation * rate IS NOT NULL
