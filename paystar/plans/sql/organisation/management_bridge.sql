-- Every manager reached from each employee, one step at a time until somebody comes up again.
-- uses: load_employee_dim
WITH RECURSIVE walked AS (
    SELECT employee_id, employee_id AS reached, manager_id AS ahead, [employee_id] AS seen
    FROM load_employee_dim
    UNION ALL
    SELECT walked.employee_id, ahead, manager.manager_id, list_append(seen, ahead)
    FROM walked
    JOIN load_employee_dim AS manager ON manager.employee_id = ahead
    WHERE NOT list_contains(seen, ahead)
)
SELECT reached AS manager_id, employee_id, CAST(len(seen) - 1 AS INT) AS distance FROM walked
