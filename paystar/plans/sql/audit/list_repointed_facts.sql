-- The facts of the staged departments, jobs and locations, beside the versions they point to.
-- uses: audit_merged_versions, build_salary_fact, department_versions, job_versions
-- uses: location_versions, merge_all_dimensions
WITH fact AS (
    SELECT 'before' AS phase, * FROM build_salary_fact
    UNION ALL
    SELECT 'after', * FROM merge_all_dimensions
),
pointers AS (
    SELECT
        phase, employee_id, year,
        unnest(['department', 'job', 'location']) AS dimension,
        unnest([surrogate_department_id, surrogate_job_id, surrogate_location_id]) AS surrogate_key
    FROM fact
)
SELECT
    dimension, phase, employee_id, year, surrogate_key, natural_key, listed.is_current,
    department_name, job_title, min_salary, max_salary, city, country_id, country_name
FROM pointers
JOIN audit_merged_versions AS listed USING (phase, dimension, surrogate_key)
LEFT JOIN department_versions ON surrogate_department_id = surrogate_key
LEFT JOIN job_versions ON surrogate_job_id = surrogate_key
LEFT JOIN location_versions ON surrogate_location_id = surrogate_key
