-- The loaded facts with the attributes of the versions they point to, and their region's currency.
-- uses: build_salary_fact, currencies, load_department_dim, load_employee_dim, load_job_dim
-- uses: load_location_dim
SELECT
    fact.*,
    employee.full_name, employee.hire_date,
    department.department_id, department.department_name,
    job.job_id, job.job_title, job.job_category,
    site.location_id, site.city, site.country_id, site.country_name, site.region_name,
    currency, rate
FROM build_salary_fact AS fact
JOIN load_employee_dim AS employee USING (surrogate_employee_id)
JOIN load_department_dim AS department USING (surrogate_department_id)
JOIN load_job_dim AS job USING (surrogate_job_id)
JOIN load_location_dim AS site USING (surrogate_location_id)
LEFT JOIN currencies USING (region_name)
