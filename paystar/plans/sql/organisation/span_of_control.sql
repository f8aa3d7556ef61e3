-- Each manager's direct reports.
-- uses: load_employee_dim
SELECT
    manager.employee_id AS manager_id,
    manager.full_name AS manager_name,
    count(*) AS direct_reports,
    count(DISTINCT report.department_id) AS departments,
    count(*) FILTER (report.salary > manager.salary) AS paid_more
FROM load_employee_dim AS manager
JOIN load_employee_dim AS report ON report.manager_id = manager.employee_id
WHERE report.employee_id <> manager.employee_id
GROUP BY 1, 2
