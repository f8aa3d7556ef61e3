-- Every change of department along an employee's spells and on to the present department.
-- uses: load_employee_dim, load_job_history
WITH posts AS (
    SELECT employee_id, start_date, end_date, department_id
    FROM load_job_history
    SEMI JOIN load_employee_dim USING (employee_id)
    UNION ALL
    SELECT employee_id, NULL, NULL, department_id FROM load_employee_dim
),
neighbours AS (
    SELECT
        employee_id,
        row_number() OVER career AS post_no,
        department_id AS from_department_id,
        lead(department_id) OVER career AS to_department_id,
        end_date AS left_on
    FROM posts
    WHERE department_id IS NOT NULL
    WINDOW career AS (
        PARTITION BY employee_id ORDER BY start_date NULLS LAST, end_date, department_id
    )
)
SELECT
    employee_id,
    CAST(row_number() OVER (PARTITION BY employee_id ORDER BY post_no) AS INT) AS move_no,
    from_department_id,
    to_department_id,
    left_on
FROM neighbours
WHERE from_department_id <> to_department_id
