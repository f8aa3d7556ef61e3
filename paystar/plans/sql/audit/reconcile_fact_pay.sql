-- The employees whose loaded facts the employee merge changes.
-- uses: build_salary_fact, restate_employee_facts
SELECT
    employee_id,
    count(*) AS fact_rows,
    held.total_compensation AS held_total,
    due.total_compensation AS due_total,
    held.surrogate_employee_id <> due.surrogate_employee_id AS is_stale,
    held.salary <> due.salary OR held.bonus IS DISTINCT FROM due.bonus AS is_mispaid
FROM build_salary_fact AS held
JOIN restate_employee_facts AS due USING (employee_id, year)
WHERE is_stale OR is_mispaid
GROUP BY ALL
