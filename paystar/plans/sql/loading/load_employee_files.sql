-- The first version of every delivered employee whose records all agree.
-- uses: delivered_records
SELECT
    *,
    TIMESTAMP '2026-01-01 00:00:00' AS effective_start_date,
    CAST(NULL AS TIMESTAMP) AS effective_end_date,
    true AS is_current
FROM delivered_records
QUALIFY count(*) OVER (PARTITION BY employee_id) = 1
