-- The cleaned values of every delivered line that passes when judged alone.
-- uses: scan_employee_files
WITH cleaned AS (
    SELECT
        file_name,
        line_no,
        TRY_CAST(employee_id AS BIGINT) AS employee_id,
        first_name || ' ' || last_name AS full_name,
        TRY_CAST(split_part(hire_date, 'T', 1) AS DATE) AS hire_date,
        job_id,
        TRY_CAST(TRY_CAST(salary AS DECIMAL(38, 2)) AS DECIMAL(8, 2)) AS salary,
        TRY_CAST(
            TRY_CAST(if(commission_pct = '', '0', commission_pct) AS DECIMAL(38, 2))
            AS DECIMAL(2, 2)
        ) AS commission_pct,
        email || '@hr.test' AS email,
        '+359' || replace(regexp_replace(phone_number, '^[^.]*\.', ''), '.', '') AS phone_number,
        TRY_CAST(manager_id AS BIGINT) AS manager_id,
        TRY_CAST(department_id AS BIGINT) AS department_id,
        line.commission_pct IS NULL AS commission_unknown
    FROM scan_employee_files AS line
    WHERE regexp_full_match(line.employee_id, '\d{1,18}')
        AND regexp_full_match(coalesce(line.manager_id, ''), '\d{0,18}')
        AND regexp_full_match(coalesce(line.department_id, ''), '\d{0,18}')
        AND regexp_full_match(split_part(line.hire_date, 'T', 1), '\d{4}-\d\d-\d\d')
        AND line.hire_date NOT LIKE '0000%'
        AND regexp_full_match(line.salary, '-?(\d+\.?\d*|\.\d+)')
        AND regexp_full_match(coalesce(line.commission_pct, ''), '(-?(\d+\.?\d*|\.\d+))?')
)
SELECT * EXCLUDE (commission_unknown)
FROM cleaned
WHERE hire_date IS NOT NULL AND salary IS NOT NULL
    AND (commission_unknown OR commission_pct IS NOT NULL)
    AND length(full_name) <= 41 AND length(job_id) <= 10
    AND length(email) <= 33 AND length(phone_number) <= 20
