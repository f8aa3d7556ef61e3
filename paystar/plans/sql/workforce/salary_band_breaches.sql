-- The employees paid outside their job's band.
-- uses: load_employee_dim, load_job_dim
SELECT
    employee_id, job_id, salary, min_salary, max_salary,
    if(salary < min_salary, 'below', 'above') AS side,
    CAST(abs(salary - if(salary < min_salary, min_salary, max_salary)) AS DECIMAL(9, 2)) AS distance
FROM load_employee_dim
JOIN load_job_dim USING (job_id)
WHERE salary NOT BETWEEN min_salary AND max_salary
