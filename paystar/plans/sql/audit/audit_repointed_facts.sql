-- The number of facts on each version of the staged departments, jobs and locations.
-- uses: audit_merged_versions, build_salary_fact, merge_all_dimensions
WITH fact AS (
    SELECT 'before' AS phase, * FROM build_salary_fact
    UNION ALL
    SELECT 'after', * FROM merge_all_dimensions
),
pointers AS (
    SELECT phase, 'department' AS dimension, surrogate_department_id AS surrogate_key FROM fact
    UNION ALL
    SELECT phase, 'job', surrogate_job_id FROM fact
    UNION ALL
    SELECT phase, 'location', surrogate_location_id FROM fact
)
SELECT phase, dimension, natural_key, surrogate_key, is_current, count(*) AS fact_rows
FROM pointers
JOIN audit_merged_versions USING (phase, dimension, surrogate_key)
GROUP BY ALL
