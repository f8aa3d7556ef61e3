-- Each employee's top: the one they reach who has no loaded manager. Cyclic lines have none.
-- uses: load_employee_dim, management_bridge
WITH tops AS (
    SELECT top.employee_id AS top_id, if(top.manager_id IS NULL, 'rooted', 'orphaned') AS status
    FROM load_employee_dim AS top
    ANTI JOIN load_employee_dim AS manager ON manager.employee_id = top.manager_id
),
ended AS (
    SELECT employee_id, top_id, distance, status
    FROM management_bridge
    JOIN tops ON top_id = manager_id
)
SELECT employee_id, top_id, distance AS depth, coalesce(status, 'cyclic') AS status
FROM load_employee_dim
LEFT JOIN ended USING (employee_id)
