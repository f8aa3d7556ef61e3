-- The warehouse after each employee batch, as an undisturbed run leaves it.
-- uses: build_salary_fact, employee_versions, validate_staged_batches
WITH fact_counts AS (SELECT employee_id, count(*) AS facts FROM build_salary_fact GROUP BY ALL),
states AS (
    SELECT
        batch_at,
        accepted,
        employee_id,
        employee_id IS NOT NULL AND coalesce(effective_end_date > batch_at, true) AS was_current,
        12 * salary + round(12 * salary * commission_pct, 2) AS total
    FROM validate_staged_batches
    LEFT JOIN employee_versions ON effective_start_date <= batch_at
    WHERE dimension = 'employee'
)
SELECT
    batch_at,
    if(accepted, 'applied', 'refused') AS status,
    count(employee_id) AS dimension_rows,
    count(*) FILTER (was_current) AS current_rows,
    CAST(coalesce(sum(facts) FILTER (was_current), 0) AS BIGINT) AS fact_rows,
    CAST(coalesce(sum(facts * total) FILTER (was_current), 0) AS DECIMAL(19, 2))
        AS total_compensation
FROM states
LEFT JOIN fact_counts USING (employee_id)
GROUP BY ALL
