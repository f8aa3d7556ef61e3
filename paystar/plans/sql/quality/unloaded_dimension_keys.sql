-- The keys that the load lost, with the number of loaded employees who depend on each.
-- uses: load_department_dim, load_employee_dim, load_job_dim, load_location_dim
WITH lost (dimension, natural_key) AS (
    SELECT 'department', CAST(department_id AS VARCHAR)
    FROM departments ANTI JOIN load_department_dim USING (department_id)
    UNION ALL
    SELECT 'job', job_id FROM jobs ANTI JOIN load_job_dim USING (job_id)
    UNION ALL
    SELECT 'location', CAST(location_id AS VARCHAR)
    FROM locations ANTI JOIN load_location_dim USING (location_id)
),
named (dimension, natural_key) AS (
    SELECT 'department', CAST(department_id AS VARCHAR) FROM load_employee_dim
    UNION ALL
    SELECT 'job', job_id FROM load_employee_dim
    UNION ALL
    SELECT 'location', CAST(location_id AS VARCHAR)
    FROM load_employee_dim JOIN load_department_dim USING (department_id)
)
SELECT dimension, natural_key, raw_rows, coalesce(staff, 0) AS employees_affected
FROM (SELECT *, count(*) AS raw_rows FROM lost WHERE natural_key IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT *, count(*) AS staff FROM named GROUP BY ALL) USING (dimension, natural_key)
