-- The latest compensation per employee as JSON records. DuckDB's to_json drops trailing zeros.
-- uses: total_compensation_per_employee_latest
SELECT
    employee_id,
    concat(
        '{"year":', year,
        ',"employee_id":', employee_id,
        ',"full_name":', to_json(full_name),
        ',"job_title":', to_json(job_title),
        ',"job_category":', to_json(job_category),
        ',"department_id":', department_id,
        ',"department_name":', to_json(department_name),
        ',"region_name":', to_json(region_name),
        ',"total_compensation":', coalesce(CAST(total_compensation AS VARCHAR), 'null'),
        ',"currency":', coalesce('"' || currency || '"', 'null'),
        '}'
    ) AS record
FROM total_compensation_per_employee_latest
