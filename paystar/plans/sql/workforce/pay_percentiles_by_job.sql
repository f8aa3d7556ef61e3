-- Exact quartiles of the 2024 salaries per job and region.
-- uses: loaded_star
WITH peers AS (
    SELECT job_id, region_name, count(*) AS headcount, list(salary ORDER BY salary) AS salaries
    FROM loaded_star
    WHERE year = 2024
    GROUP BY ALL
)
SELECT
    job_id,
    region_name,
    headcount,
    salaries[1] AS lowest,
    salaries[(headcount + 3) // 4] AS p25,
    salaries[(headcount + 1) // 2] AS p50,
    salaries[(3 * headcount + 3) // 4] AS p75,
    salaries[headcount] AS highest
FROM peers
