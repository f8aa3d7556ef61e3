-- The natural key of every staged row of any dimension, with the first rule the row breaks.
-- uses: judged_staging_employees, judged_staging_locations
SELECT 'employee' AS dimension, batch_at, CAST(employee_id AS VARCHAR) AS natural_key, reason
FROM judged_staging_employees
UNION ALL
SELECT
    'department',
    batch_at,
    CAST(department_id AS VARCHAR),
    CASE
        WHEN department_id || department_name || location_id IS NULL THEN 'missing'
        WHEN length(department_name) > 30 THEN 'too_long'
    END
FROM staging_departments
UNION ALL
SELECT
    'job',
    batch_at,
    job_id,
    CASE
        WHEN job_id || job_title || min_salary || max_salary IS NULL THEN 'missing'
        WHEN length(job_id) > 10 OR length(job_title) > 35 THEN 'too_long'
        WHEN min_salary NOT BETWEEN -999999 AND 999999
            OR max_salary NOT BETWEEN -999999 AND 999999 THEN 'overflow'
    END
FROM staging_jobs
UNION ALL
SELECT 'location', batch_at, CAST(location_id AS VARCHAR), reason
FROM judged_staging_locations
