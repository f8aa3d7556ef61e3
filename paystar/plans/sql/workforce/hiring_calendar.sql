-- Every day of the calendar with its number of hires.
-- uses: calendar_days, load_employee_dim
SELECT calendar_days.*, count(employee_id) AS hires
FROM calendar_days
LEFT JOIN load_employee_dim ON hire_date = dates
GROUP BY ALL
