-- The current employees paid below the minimum of their current job, lifted to it.
-- uses: employee_versions, job_versions
SELECT
    employee_id, full_name, hire_date, job_id, CAST(min_salary AS DECIMAL(8, 2)) AS salary,
    commission_pct, email, phone_number, manager_id, department_id
FROM employee_versions AS employee
JOIN job_versions AS job USING (job_id)
WHERE employee.is_current AND job.is_current AND employee.salary < min_salary
