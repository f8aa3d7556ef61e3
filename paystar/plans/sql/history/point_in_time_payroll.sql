-- Headcount and payroll per department on the first of each month of 2026.
-- uses: department_versions, employee_versions, location_versions
SELECT
    as_of,
    department.department_id,
    department_name,
    region_name,
    count(*) AS headcount,
    CAST(sum(salary) AS DECIMAL(19, 2)) AS monthly_salary
FROM generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) AS m (as_of)
JOIN employee_versions AS employee
    ON as_of >= employee.effective_start_date
    AND as_of < coalesce(employee.effective_end_date, 'infinity')
    AND as_of >= hire_date
JOIN department_versions AS department
    ON department.department_id = employee.department_id
    AND as_of >= department.effective_start_date
    AND as_of < coalesce(department.effective_end_date, 'infinity')
LEFT JOIN location_versions AS site
    ON site.location_id = department.location_id
    AND as_of >= site.effective_start_date
    AND as_of < coalesce(site.effective_end_date, 'infinity')
GROUP BY ALL
