-- Runs of versions with the same pay. Within a run, the two row numbers keep their difference.
-- uses: employee_versions
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY employee_id ORDER BY effective_start_date)
        - row_number() OVER (
            PARTITION BY employee_id, salary, commission_pct ORDER BY effective_start_date
        ) AS run
    FROM employee_versions
)
SELECT
    employee_id,
    min(effective_start_date) AS valid_from,
    if(bool_or(is_current), NULL, max(effective_end_date)) AS valid_to,
    salary,
    commission_pct,
    count(*) AS versions
FROM runs
GROUP BY employee_id, salary, commission_pct, run
