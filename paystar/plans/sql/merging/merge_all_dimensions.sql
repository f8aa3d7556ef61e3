-- The restated facts, pointing to the current version of what they pointed to at load.
-- uses: department_versions, job_versions, loaded_star, location_versions, restate_employee_facts
SELECT fact.* REPLACE (
    department.surrogate_department_id AS surrogate_department_id,
    job.surrogate_job_id AS surrogate_job_id,
    site.surrogate_location_id AS surrogate_location_id
)
FROM restate_employee_facts AS fact
JOIN loaded_star AS loaded ON loaded.employee_id = fact.employee_id AND loaded.year = fact.year
JOIN department_versions AS department
    ON department.department_id = loaded.department_id AND department.is_current
JOIN job_versions AS job ON job.job_id = loaded.job_id AND job.is_current
JOIN location_versions AS site ON site.location_id = loaded.location_id AND site.is_current
