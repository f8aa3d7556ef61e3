-- The keys that are null or repeated within a batch.
WITH staged AS (
    SELECT
        'employee' AS dimension,
        batch_at,
        CAST(employee_id AS VARCHAR) AS natural_key,
        to_json(e) AS content
    FROM (SELECT * EXCLUDE (arrived_at) FROM staging_employees) AS e
    UNION ALL
    SELECT 'department', batch_at, CAST(department_id AS VARCHAR), to_json(d)
    FROM staging_departments AS d
    UNION ALL
    SELECT 'job', batch_at, job_id, to_json(j) FROM staging_jobs AS j
    UNION ALL
    SELECT 'location', batch_at, CAST(location_id AS VARCHAR), to_json(l)
    FROM staging_locations AS l
)
SELECT
    dimension, batch_at, natural_key,
    count(*) AS row_count,
    count(DISTINCT content) AS distinct_rows
FROM staged
GROUP BY ALL
HAVING natural_key IS NULL OR count(*) > 1
