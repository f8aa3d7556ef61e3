-- One fact per loaded employee and year since hire.
-- uses: calendar_days, load_department_dim, load_employee_dim, load_job_dim, load_location_dim
WITH paid AS (
    SELECT
        employee_id,
        hire_date,
        surrogate_employee_id,
        surrogate_department_id,
        surrogate_job_id,
        surrogate_location_id,
        salary AS monthly,
        12 * salary AS yearly,
        round(12 * salary * commission_pct, 2) AS commission
    FROM load_employee_dim
    JOIN load_department_dim USING (department_id)
    JOIN load_job_dim USING (job_id)
    JOIN load_location_dim USING (location_id)
),
year_ends AS (SELECT year, surrogate_time_id FROM calendar_days WHERE month = 12 AND day = 31)
SELECT
    employee_id,
    year,
    md5(concat(
        surrogate_employee_id, surrogate_department_id, surrogate_job_id, surrogate_time_id,
        surrogate_location_id, monthly, '2026-01-01 00:00:00'
    )) AS surrogate_fact_id,
    surrogate_employee_id,
    surrogate_department_id,
    surrogate_job_id,
    surrogate_time_id,
    surrogate_location_id,
    CAST(yearly AS DECIMAL(9, 2)) AS salary,
    CAST(commission AS DECIMAL(9, 2)) AS bonus,
    CAST(yearly + commission AS DECIMAL(9, 2)) AS total_compensation,
    TIMESTAMP '2026-01-01 00:00:00' AS effective_date
FROM paid
JOIN year_ends ON year >= year(hire_date)
WHERE abs(yearly) < 1e7 AND abs(yearly + coalesce(commission, 0)) < 1e7
