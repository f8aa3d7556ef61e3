-- The facts after all merges with the attributes of the versions they point to, and their currency.
-- uses: currencies, department_versions, employee_versions, job_versions, location_versions
-- uses: merge_all_dimensions
SELECT
    fact.*,
    employee.full_name, employee.hire_date,
    department.department_id, department.department_name,
    job.job_id, job.job_title, job.job_category,
    site.location_id, site.city, site.country_id, site.country_name, site.region_name,
    currency, rate
FROM merge_all_dimensions AS fact
JOIN employee_versions AS employee USING (surrogate_employee_id)
JOIN department_versions AS department USING (surrogate_department_id)
JOIN job_versions AS job USING (surrogate_job_id)
JOIN location_versions AS site USING (surrogate_location_id)
LEFT JOIN currencies USING (region_name)
