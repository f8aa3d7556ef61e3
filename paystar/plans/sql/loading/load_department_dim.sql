-- The first version of every department that can be loaded.
SELECT
    md5(concat(department_id, department_name, location_id, manager_id, '2026-01-01 00:00:00'))
        AS surrogate_department_id,
    *,
    TIMESTAMP '2026-01-01 00:00:00' AS effective_start_date,
    CAST(NULL AS TIMESTAMP) AS effective_end_date,
    true AS is_current
FROM (
    SELECT DISTINCT department_id, department_name, location_id, manager_id
    FROM departments
    WHERE department_id IS NOT NULL AND location_id IS NOT NULL AND length(department_name) <= 30
)
QUALIFY count(*) OVER (PARTITION BY department_id) = 1
