-- The versions of all four dimensions before and after the merges, in common columns.
-- uses: department_versions, employee_versions, job_versions, load_department_dim
-- uses: load_employee_dim, load_job_dim, load_location_dim, location_versions
SELECT *
FROM (
    SELECT 'employee', 'before', CAST(employee_id AS VARCHAR), surrogate_employee_id,
        effective_start_date, effective_end_date, is_current
    FROM load_employee_dim
    UNION ALL
    SELECT 'employee', 'after', CAST(employee_id AS VARCHAR), surrogate_employee_id,
        effective_start_date, effective_end_date, is_current
    FROM employee_versions
    UNION ALL
    SELECT 'department', 'before', CAST(department_id AS VARCHAR), surrogate_department_id,
        effective_start_date, effective_end_date, is_current
    FROM load_department_dim
    UNION ALL
    SELECT 'department', 'after', CAST(department_id AS VARCHAR), surrogate_department_id,
        effective_start_date, effective_end_date, is_current
    FROM department_versions
    UNION ALL
    SELECT 'job', 'before', CAST(job_id AS VARCHAR), surrogate_job_id,
        effective_start_date, effective_end_date, is_current
    FROM load_job_dim
    UNION ALL
    SELECT 'job', 'after', CAST(job_id AS VARCHAR), surrogate_job_id,
        effective_start_date, effective_end_date, is_current
    FROM job_versions
    UNION ALL
    SELECT 'location', 'before', CAST(location_id AS VARCHAR), surrogate_location_id,
        effective_start_date, effective_end_date, is_current
    FROM load_location_dim
    UNION ALL
    SELECT 'location', 'after', CAST(location_id AS VARCHAR), surrogate_location_id,
        effective_start_date, effective_end_date, is_current
    FROM location_versions
) AS versions (
    dimension, phase, natural_key, surrogate_key,
    effective_start_date, effective_end_date, is_current
)
