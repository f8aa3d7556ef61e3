-- Every day of the calendar with the number of facts that carry its key.
-- uses: build_salary_fact, calendar_days
SELECT calendar_days.*, count(employee_id) AS fact_rows
FROM calendar_days
LEFT JOIN (SELECT surrogate_time_id, employee_id FROM build_salary_fact) USING (surrogate_time_id)
GROUP BY ALL
