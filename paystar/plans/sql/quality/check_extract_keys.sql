-- The null and the repeated natural keys of the six extracts.
WITH extracted (table_name, natural_key, content) AS (
    SELECT 'employees', CAST(employee_id AS VARCHAR), to_json(employees) FROM employees
    UNION ALL
    SELECT 'departments', CAST(department_id AS VARCHAR), to_json(departments) FROM departments
    UNION ALL
    SELECT 'jobs', job_id, to_json(jobs) FROM jobs
    UNION ALL
    SELECT 'locations', CAST(location_id AS VARCHAR), to_json(locations) FROM locations
    UNION ALL
    SELECT 'countries', country_id, to_json(countries) FROM countries
    UNION ALL
    SELECT 'regions', CAST(region_id AS VARCHAR), to_json(regions) FROM regions
)
SELECT table_name, natural_key, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM extracted
GROUP BY ALL
HAVING natural_key IS NULL OR count(*) > 1
