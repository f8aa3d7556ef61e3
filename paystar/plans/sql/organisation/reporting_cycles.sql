-- The employees who are reached from their own manager.
-- uses: load_employee_dim, management_bridge
WITH members AS (
    SELECT employee.employee_id, employee.manager_id, distance + 1 AS cycle_length
    FROM load_employee_dim AS employee
    JOIN management_bridge AS back
        ON back.employee_id = employee.manager_id AND back.manager_id = employee.employee_id
),
above AS (SELECT employee_id, min(manager_id) AS cycle_id FROM management_bridge GROUP BY 1),
below AS (SELECT manager_id AS employee_id, count(*) AS people FROM management_bridge GROUP BY 1)
SELECT employee_id, manager_id, cycle_id, cycle_length, people - cycle_length AS staff_below
FROM members
JOIN above USING (employee_id)
JOIN below USING (employee_id)
