-- The employees whose facts name another department, job or location than their current version.
-- uses: department_versions, employee_versions, merged_star
SELECT
    fact.employee_id,
    fact.department_id AS fact_department_id,
    employee.department_id AS current_department_id,
    fact.job_id AS fact_job_id,
    employee.job_id AS current_job_id,
    fact.location_id AS fact_location_id,
    department.location_id AS current_location_id,
    count(*) AS fact_rows
FROM merged_star AS fact
JOIN employee_versions AS employee
    ON employee.employee_id = fact.employee_id AND employee.is_current
LEFT JOIN (SELECT * FROM department_versions WHERE is_current) AS department
    ON department.department_id = employee.department_id
WHERE fact.department_id IS DISTINCT FROM employee.department_id
    OR fact.job_id IS DISTINCT FROM employee.job_id
    OR fact.location_id IS DISTINCT FROM department.location_id
GROUP BY ALL
