-- The distinct records among the passing lines, each with its surrogate key and tenure band.
-- uses: passing_lines
SELECT DISTINCT
    md5(concat(
        employee_id, full_name, hire_date, job_id, salary, CAST(commission_pct AS DECIMAL(3, 2)),
        email, phone_number, manager_id, department_id, '2026-01-01 00:00:00'
    )) AS surrogate_employee_id,
    * EXCLUDE (file_name, line_no),
    CASE
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 1 YEAR THEN 'Less than 1 year'
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 4 YEAR THEN '1-3 years'
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 7 YEAR THEN '4-6 years'
        WHEN hire_date > DATE '2026-01-01' - INTERVAL 11 YEAR THEN '7-10 years'
        ELSE '10+ years'
    END AS tenure_band
FROM passing_lines
