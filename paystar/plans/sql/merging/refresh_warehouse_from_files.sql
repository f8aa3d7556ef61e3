-- The employee versions after one batch of delivered changes, with totals of their facts.
-- Cleaned records can break only one rule for staged rows, that their yearly pay must fit.
-- uses: build_salary_fact, load_employee_dim, stage_changes_from_files
WITH batch AS (
    SELECT *, TIMESTAMP '2026-02-01' AS batch_at
    FROM stage_changes_from_files
    QUALIFY max(greatest(
        abs(12 * salary), abs(12 * salary + round(12 * salary * commission_pct, 2))
    )) OVER () < 1e7
),
opened AS (
    SELECT
        employee_id, surrogate_employee_id, tenure_band, effective_start_date,
        salary, commission_pct
    FROM load_employee_dim
    UNION ALL
    SELECT
        employee_id,
        md5(concat(
            employee_id, full_name, hire_date, job_id, salary,
            CAST(commission_pct AS DECIMAL(3, 2)), email, phone_number, manager_id, department_id,
            batch_at
        )),
        CASE
            WHEN hire_date > batch_at - INTERVAL 1 YEAR THEN 'Less than 1 year'
            WHEN hire_date > batch_at - INTERVAL 4 YEAR THEN '1-3 years'
            WHEN hire_date > batch_at - INTERVAL 7 YEAR THEN '4-6 years'
            WHEN hire_date > batch_at - INTERVAL 11 YEAR THEN '7-10 years'
            ELSE '10+ years'
        END,
        batch_at, salary, commission_pct
    FROM batch
),
chained AS (
    SELECT
        *,
        lead(effective_start_date) OVER history AS effective_end_date,
        if(lead(effective_start_date) OVER history IS NULL, coalesce(facts, 0), 0) AS fact_rows
    FROM opened
    LEFT JOIN (SELECT employee_id, count(*) AS facts FROM build_salary_fact GROUP BY ALL)
        USING (employee_id)
    WINDOW history AS (PARTITION BY employee_id ORDER BY effective_start_date)
)
SELECT
    employee_id, surrogate_employee_id, tenure_band, effective_start_date, effective_end_date,
    effective_end_date IS NULL AS is_current,
    fact_rows,
    CAST(coalesce(fact_rows * (12 * salary + round(12 * salary * commission_pct, 2)), 0)
        AS DECIMAL(19, 2)) AS total_compensation
FROM chained
