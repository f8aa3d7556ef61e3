-- The loaded employees who have no facts, with the first reason.
-- uses: build_salary_fact, load_department_dim, load_employee_dim, load_job_dim, load_location_dim
SELECT
    employee_id,
    full_name,
    department_id,
    job_id,
    hire_date,
    CASE
        WHEN department_id IS NULL THEN 'no_department'
        WHEN surrogate_department_id IS NULL THEN 'unknown_department'
        WHEN surrogate_job_id IS NULL THEN 'unknown_job'
        WHEN surrogate_location_id IS NULL THEN 'unknown_location'
        WHEN year(hire_date) > 2024 THEN 'hired_after_calendar'
        ELSE 'pay_overflow'
    END AS reason
FROM load_employee_dim
ANTI JOIN build_salary_fact USING (employee_id)
LEFT JOIN load_department_dim USING (department_id)
LEFT JOIN load_job_dim USING (job_id)
LEFT JOIN load_location_dim USING (location_id)
