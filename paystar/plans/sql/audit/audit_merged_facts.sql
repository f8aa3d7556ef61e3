-- The facts on any version of a staged employee, before and after the merge.
-- uses: build_salary_fact, employee_versions, load_employee_dim, restate_employee_facts
WITH fact AS (
    SELECT 'before' AS phase, * FROM build_salary_fact
    UNION ALL
    SELECT 'after', * FROM restate_employee_facts
),
employee AS (
    SELECT 'before' AS phase, * FROM load_employee_dim
    UNION ALL
    SELECT 'after', * FROM employee_versions
)
SELECT
    phase, employee.employee_id, year, surrogate_employee_id, full_name,
    fact.salary AS yearly_salary, bonus, commission_pct, total_compensation, is_current
FROM fact
JOIN employee USING (phase, surrogate_employee_id)
WHERE employee.employee_id IN (SELECT employee_id FROM staging_employees)
