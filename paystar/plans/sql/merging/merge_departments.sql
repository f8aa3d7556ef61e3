-- Every department version after the merge. The current one has all of the department's facts.
-- uses: department_versions, loaded_star
SELECT history.*, if(is_current, coalesce(facts, 0), 0) AS fact_rows
FROM department_versions AS history
LEFT JOIN (SELECT department_id, count(*) AS facts FROM loaded_star GROUP BY ALL)
    USING (department_id)
