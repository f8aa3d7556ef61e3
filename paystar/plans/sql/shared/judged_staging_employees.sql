-- Every staged employee row as the version it would open, with the first rule it breaks.
SELECT
    md5(concat(
        employee_id, full_name, hire_date, job_id, salary, CAST(commission_pct AS DECIMAL(3, 2)),
        email, phone_number, manager_id, department_id, batch_at
    )) AS surrogate_employee_id,
    *,
    CASE
        WHEN hire_date > batch_at - INTERVAL 1 YEAR THEN 'Less than 1 year'
        WHEN hire_date > batch_at - INTERVAL 4 YEAR THEN '1-3 years'
        WHEN hire_date > batch_at - INTERVAL 7 YEAR THEN '4-6 years'
        WHEN hire_date > batch_at - INTERVAL 11 YEAR THEN '7-10 years'
        ELSE '10+ years'
    END AS tenure_band,
    CASE
        WHEN employee_id || full_name || hire_date || job_id || salary || email || phone_number
            IS NULL THEN 'missing'
        WHEN length(full_name) > 41 OR length(job_id) > 10 OR length(email) > 33
            OR length(phone_number) > 20 THEN 'too_long'
        WHEN NOT regexp_matches(email, '@[hH][rR]\.[tT][eE][sS][tT]$')
            OR NOT starts_with(phone_number, '+359') THEN 'bad_contact'
        WHEN abs(12 * salary) >= 1e7
            OR abs(12 * salary + round(12 * salary * commission_pct, 2)) >= 1e7 THEN 'overflow'
    END AS reason
FROM staging_employees
