-- Hires in, and up to the end of, every quarter of the calendar, per job category.
-- uses: calendar_days, load_employee_dim, load_job_dim
WITH quarters AS (
    SELECT fiscal_year, fiscal_quarter, min(dates) AS first_day, max(dates) AS last_day
    FROM calendar_days
    GROUP BY ALL
),
hired AS (
    SELECT job_category, hire_date FROM load_job_dim LEFT JOIN load_employee_dim USING (job_id)
)
SELECT
    fiscal_year,
    fiscal_quarter,
    job_category,
    count(*) FILTER (hire_date BETWEEN first_day AND last_day) AS hires,
    count(*) FILTER (hire_date <= last_day) AS hired_to_date
FROM quarters, hired
GROUP BY ALL
