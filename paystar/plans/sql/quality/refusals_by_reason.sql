-- How many rows of each extract the load refuses, by the first reason that applies.
-- uses: dated_job_history, load_department_dim, load_job_dim, load_location_dim
-- uses: quarantine_employees
WITH places AS (SELECT DISTINCT * FROM countries JOIN regions USING (region_id)),
judged (table_name, reason) AS (
    SELECT 'employees', reason FROM quarantine_employees
    UNION ALL
    SELECT 'departments', CASE
        WHEN department_id || department_name || location_id IS NULL THEN 'missing'
        WHEN length(department_name) > 30 THEN 'too_long'
        WHEN department_id NOT IN (SELECT department_id FROM load_department_dim) THEN 'conflict'
    END
    FROM departments
    UNION ALL
    SELECT 'jobs', CASE
        WHEN job_id || job_title || min_salary || max_salary IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(min_salary, '-?\d{1,6}')
            OR NOT regexp_full_match(max_salary, '-?\d{1,6}') THEN 'bad_number'
        WHEN length(job_id) > 10 OR length(job_title) > 35 THEN 'too_long'
        WHEN job_id NOT IN (SELECT job_id FROM load_job_dim) THEN 'conflict'
    END
    FROM jobs
    UNION ALL
    SELECT 'locations', CASE
        WHEN region_id IS NULL THEN 'unknown_country'
        WHEN location_id || street_address || postal_code || city || state_province || country_name
            || region_name IS NULL THEN 'missing'
        WHEN length(street_address) > 40 OR length(postal_code) > 12 OR length(city) > 30
            OR length(state_province) > 25 OR length(country_id) > 2 OR length(country_name) > 52
            OR length(region_name) > 25 THEN 'too_long'
        WHEN location_id NOT IN (SELECT location_id FROM load_location_dim) THEN 'conflict'
    END
    FROM locations
    LEFT JOIN places USING (country_id)
    UNION ALL
    SELECT 'job_history', CASE
        WHEN employee_id || start_date || end_date IS NULL THEN 'missing'
        WHEN NOT coalesce(year(first_day) > 0 AND year(last_day) > 0, false) THEN 'bad_date'
        WHEN last_day < first_day THEN 'reversed'
    END
    FROM dated_job_history
)
SELECT table_name, reason, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
