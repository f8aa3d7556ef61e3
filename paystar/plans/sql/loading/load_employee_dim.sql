-- The first version of every employee who can be loaded.
-- uses: judged_employees
SELECT
    md5(concat(
        employee_id, full_name, hire_date, job_id, salary, CAST(commission_pct AS DECIMAL(3, 2)),
        email, phone_number, manager_id, department_id, '2026-01-01 00:00:00'
    )) AS surrogate_employee_id,
    *,
    CASE
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 1 YEAR THEN 'Less than 1 year'
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 4 YEAR THEN '1-3 years'
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 7 YEAR THEN '4-6 years'
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 11 YEAR THEN '7-10 years'
        ELSE '10+ years'
    END AS tenure_band,
    TIMESTAMP '2026-01-01 00:00:00' AS effective_start_date,
    CAST(NULL AS TIMESTAMP) AS effective_end_date,
    true AS is_current
FROM (SELECT DISTINCT employee_id, cleaned.* FROM judged_employees WHERE reason IS NULL)
