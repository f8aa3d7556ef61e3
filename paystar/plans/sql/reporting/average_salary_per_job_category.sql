-- The mean 2024 salary in EUR per job category, rounded half to even in integer arithmetic.
-- uses: loaded_star
WITH sums AS (
    SELECT
        job_category,
        CAST(sum(salary * rate) * 100000 AS HUGEINT) AS dividend,
        nullif(count(rate), 0) * 1000 AS divisor
    FROM loaded_star
    WHERE year = 2024
    GROUP BY ALL
),
divided AS (
    SELECT *, abs(dividend) // divisor AS cents, 2 * (abs(dividend) % divisor) AS twice_rest
    FROM sums
)
SELECT
    job_category,
    CAST(
        CAST(sign(dividend) * (cents + if(twice_rest + cents % 2 > divisor, 1, 0)) AS BIGINT) * 0.01
        AS DECIMAL(11, 2)
    ) AS salary
FROM divided
ORDER BY job_category
