-- The distinct valid spells.
-- uses: dated_job_history
SELECT DISTINCT
    employee_id,
    first_day AS start_date,
    last_day AS end_date,
    job_id,
    department_id,
    CAST(last_day - first_day + 1 AS INT) AS days
FROM dated_job_history
WHERE employee_id IS NOT NULL AND first_day BETWEEN DATE '0001-01-01' AND last_day
