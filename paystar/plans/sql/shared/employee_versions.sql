-- The employee dimension after its accepted batches.
-- uses: judged_staging_employees, load_employee_dim, validate_staged_batches
WITH opened AS (
    SELECT * EXCLUDE (effective_end_date, is_current) FROM load_employee_dim
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_at, arrived_at, reason), batch_at AS effective_start_date
    FROM judged_staging_employees
    WHERE batch_at IN (
        SELECT batch_at FROM validate_staged_batches WHERE dimension = 'employee' AND accepted
    )
)
SELECT
    *,
    lead(effective_start_date) OVER history AS effective_end_date,
    lead(effective_start_date) OVER history IS NULL AS is_current
FROM opened
WINDOW history AS (PARTITION BY employee_id ORDER BY effective_start_date)
