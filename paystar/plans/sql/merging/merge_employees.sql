-- Every employee version after the merge. The current one has all of the employee's facts.
-- uses: employee_versions, loaded_star
SELECT history.*, if(is_current, coalesce(facts, 0), 0) AS fact_rows
FROM employee_versions AS history
LEFT JOIN (SELECT employee_id, count(*) AS facts FROM loaded_star GROUP BY ALL)
    USING (employee_id)
