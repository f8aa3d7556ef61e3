-- The mean salary per job category, rounded half away from zero in integer arithmetic.
-- uses: loaded_star
WITH sums AS (
    SELECT job_category, CAST(sum(salary) * 1000000 AS HUGEINT) AS millionths, count(*) AS n
    FROM loaded_star
    GROUP BY ALL
)
SELECT
    job_category,
    CAST(
        CAST(sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)) AS BIGINT) * 0.000001
        AS DECIMAL(13, 6)
    ) AS average_yearly_salary
FROM sums
ORDER BY average_yearly_salary DESC, job_category
