-- Every attribute that differs between a version and the one that ended when it began.
-- uses: employee_versions
WITH attributes AS (
    SELECT
        employee_id,
        effective_start_date,
        effective_end_date,
        unnest([
            'full_name', 'hire_date', 'job_id', 'salary', 'commission_pct', 'email', 'phone_number',
            'manager_id', 'department_id'
        ]) AS attribute,
        unnest([
            full_name, CAST(hire_date AS VARCHAR), job_id, CAST(salary AS VARCHAR),
            CAST(CAST(commission_pct AS DECIMAL(3, 2)) AS VARCHAR), email, phone_number,
            CAST(manager_id AS VARCHAR), CAST(department_id AS VARCHAR)
        ]) AS content
    FROM employee_versions
)
SELECT
    later.employee_id,
    later.effective_start_date AS changed_at,
    later.attribute,
    earlier.content AS old_value,
    later.content AS new_value
FROM attributes AS later
JOIN attributes AS earlier
    ON earlier.employee_id = later.employee_id
    AND earlier.attribute = later.attribute
    AND earlier.effective_end_date = later.effective_start_date
WHERE earlier.content IS DISTINCT FROM later.content
