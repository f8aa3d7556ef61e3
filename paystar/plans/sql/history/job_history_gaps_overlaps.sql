-- The spells that do not start on the day after all earlier ones have ended.
-- uses: load_job_history
WITH covered AS (
    SELECT
        *,
        max(end_date) OVER (
            PARTITION BY employee_id ORDER BY start_date, end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until
    FROM (SELECT DISTINCT employee_id, start_date, end_date FROM load_job_history)
)
SELECT *, 'gap' AS kind, CAST(start_date - covered_until - 1 AS INT) AS days
FROM covered
WHERE start_date > covered_until + 1
UNION ALL
SELECT *, 'overlap', CAST(least(end_date, covered_until) - start_date + 1 AS INT)
FROM covered
WHERE start_date <= covered_until
