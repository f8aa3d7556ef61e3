-- Each employee's dimension keys and number of facts.
-- uses: build_salary_fact
SELECT
    employee_id,
    surrogate_employee_id,
    surrogate_department_id,
    surrogate_job_id,
    surrogate_location_id,
    count(*) AS fact_rows
FROM build_salary_fact
GROUP BY ALL
