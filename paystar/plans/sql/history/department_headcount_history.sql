-- Headcount per department on each 31 December, by the covering spell or else the present post.
-- uses: calendar_days, load_employee_dim, load_job_history
WITH placed AS (
    SELECT
        year,
        coalesce(spell.department_id, employee.department_id) AS department_id,
        spell.department_id IS NOT NULL AS by_spell
    FROM load_employee_dim AS employee
    JOIN (SELECT * FROM calendar_days WHERE month = 12 AND day = 31) ON hire_date <= dates
    LEFT JOIN (SELECT * FROM load_job_history WHERE department_id IS NOT NULL) AS spell
        ON spell.employee_id = employee.employee_id AND dates BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY employee.employee_id, year ORDER BY start_date DESC, spell.department_id
    ) = 1
)
SELECT year, department_id, count(*) AS headcount, count(*) FILTER (by_spell) AS from_history
FROM placed
WHERE department_id IS NOT NULL
GROUP BY ALL
