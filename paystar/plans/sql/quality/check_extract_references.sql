-- The ids in the raw extracts that refer to nothing.
SELECT source_column, missing_value, count(*) AS row_count
FROM (
    SELECT 'employees.manager_id', CAST(s.manager_id AS VARCHAR)
    FROM employees AS s ANTI JOIN employees AS t ON t.employee_id = s.manager_id
    UNION ALL
    SELECT 'departments.manager_id', CAST(s.manager_id AS VARCHAR)
    FROM departments AS s ANTI JOIN employees AS t ON t.employee_id = s.manager_id
    UNION ALL
    SELECT 'job_history.employee_id', CAST(s.employee_id AS VARCHAR)
    FROM job_history AS s ANTI JOIN employees AS t ON t.employee_id = s.employee_id
    UNION ALL
    SELECT 'employees.department_id', CAST(s.department_id AS VARCHAR)
    FROM employees AS s ANTI JOIN departments AS t ON t.department_id = s.department_id
    UNION ALL
    SELECT 'job_history.department_id', CAST(s.department_id AS VARCHAR)
    FROM job_history AS s ANTI JOIN departments AS t ON t.department_id = s.department_id
    UNION ALL
    SELECT 'employees.job_id', CAST(s.job_id AS VARCHAR)
    FROM employees AS s ANTI JOIN jobs AS t ON t.job_id = s.job_id
    UNION ALL
    SELECT 'job_history.job_id', CAST(s.job_id AS VARCHAR)
    FROM job_history AS s ANTI JOIN jobs AS t ON t.job_id = s.job_id
    UNION ALL
    SELECT 'departments.location_id', CAST(s.location_id AS VARCHAR)
    FROM departments AS s ANTI JOIN locations AS t ON t.location_id = s.location_id
    UNION ALL
    SELECT 'locations.country_id', CAST(s.country_id AS VARCHAR)
    FROM locations AS s ANTI JOIN countries AS t ON t.country_id = s.country_id
    UNION ALL
    SELECT 'countries.region_id', CAST(s.region_id AS VARCHAR)
    FROM countries AS s ANTI JOIN regions AS t ON t.region_id = s.region_id
) AS dangling (source_column, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
