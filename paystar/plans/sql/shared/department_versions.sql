-- The department dimension after its accepted batches.
-- uses: load_department_dim, validate_staged_batches
WITH opened AS (
    SELECT * EXCLUDE (effective_end_date, is_current) FROM load_department_dim
    UNION ALL
    SELECT md5(concat(department_id, department_name, location_id, manager_id, batch_at)), *
    FROM staging_departments
    WHERE batch_at IN (
        SELECT batch_at FROM validate_staged_batches WHERE dimension = 'department' AND accepted
    )
)
SELECT
    *,
    lead(effective_start_date) OVER history AS effective_end_date,
    lead(effective_start_date) OVER history IS NULL AS is_current
FROM opened
WINDOW history AS (PARTITION BY department_id ORDER BY effective_start_date)
