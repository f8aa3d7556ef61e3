-- Every row of the employee extract with its cleaned values and the first reason to refuse it.
WITH converted AS (
    SELECT
        *,
        {
            full_name: first_name || ' ' || last_name,
            hire_date: CASE
                WHEN regexp_full_match(split_part(hire_date, 'T', 1), '\d{4}-\d\d-\d\d')
                    AND hire_date NOT LIKE '0000%'
                THEN TRY_CAST(split_part(hire_date, 'T', 1) AS DATE)
            END,
            job_id: job_id,
            salary: CASE
                WHEN regexp_full_match(salary, '-?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(TRY_CAST(salary AS DECIMAL(38, 2)) AS DECIMAL(8, 2))
            END,
            commission_pct: CASE
                WHEN commission_pct = '' THEN CAST(0 AS DECIMAL(2, 2))
                WHEN regexp_full_match(commission_pct, '-?(\d+\.?\d*|\.\d+)')
                THEN TRY_CAST(TRY_CAST(commission_pct AS DECIMAL(38, 2)) AS DECIMAL(2, 2))
            END,
            email: email || '@hr.test',
            phone_number: '+359' || replace(regexp_replace(phone_number, '^[^.]*\.', ''), '.', ''),
            manager_id: manager_id,
            department_id: department_id
        } AS cleaned
    FROM employees
),
judged AS (
    SELECT
        *,
        CASE
            WHEN employee_id || first_name || last_name || email || phone_number || hire_date
                || job_id || salary IS NULL THEN 'missing'
            WHEN cleaned.hire_date IS NULL THEN 'bad_date'
            WHEN cleaned.salary IS NULL
                OR (commission_pct IS NOT NULL AND cleaned.commission_pct IS NULL) THEN 'bad_number'
            WHEN length(cleaned.full_name) > 41 OR length(job_id) > 10 OR length(cleaned.email) > 33
                OR length(cleaned.phone_number) > 20 THEN 'too_long'
        END AS fault
    FROM converted
),
conflicts AS (
    SELECT employee_id
    FROM judged
    WHERE fault IS NULL
    GROUP BY ALL
    HAVING count(DISTINCT cleaned) > 1
)
SELECT
    * EXCLUDE (fault),
    coalesce(fault, CASE WHEN employee_id IN (FROM conflicts) THEN 'conflict' END) AS reason
FROM judged
