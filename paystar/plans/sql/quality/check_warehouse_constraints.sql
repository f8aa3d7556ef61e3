-- Violations per rule, with the merged facts beside the merged and beside the loaded dimensions.
-- uses: all_versions, calendar_days, employee_versions, job_versions, load_employee_dim
-- uses: load_job_dim, merge_all_dimensions
WITH states (state, phase) AS (VALUES ('merged', 'after'), ('torn', 'before')),
employee AS (
    SELECT 'before' AS phase, * FROM load_employee_dim
    UNION ALL
    SELECT 'after', * FROM employee_versions
),
job AS (
    SELECT 'before' AS phase, * FROM load_job_dim UNION ALL SELECT 'after', * FROM job_versions
),
fact AS (SELECT unnest(['before', 'after']) AS phase, * FROM merge_all_dimensions),
checked (phase, table_name, rule, broken) AS (
    SELECT phase, dimension || '_dim', 'primary_key',
        surrogate_key IS NULL OR count(*) OVER (PARTITION BY phase, dimension, surrogate_key) > 1
    FROM all_versions
    UNION ALL
    SELECT phase, dimension || '_dim', 'one_current',
        natural_key IS NULL
        OR count(*) FILTER (is_current) OVER (PARTITION BY phase, dimension, natural_key) <> 1
    FROM all_versions
    UNION ALL
    SELECT phase, 'employee_dim', 'domain',
        tenure_band NOT IN ('Less than 1 year', '1-3 years', '4-6 years', '7-10 years', '10+ years')
    FROM employee
    UNION ALL
    SELECT phase, 'job_dim', 'domain',
        job_category NOT IN ('Management', 'Technical/Professional', 'Clerical/Support', 'Other')
    FROM job
    UNION ALL
    SELECT phase, 'employee_dim', 'pattern',
        email NOT ILIKE '%@hr.test' OR NOT starts_with(phone_number, '+359')
    FROM employee
    UNION ALL
    SELECT unnest(['before', 'after']), 'time_dim', 'primary_key',
        count(*) OVER (PARTITION BY surrogate_time_id) > 1
    FROM calendar_days
    UNION ALL
    SELECT phase, 'employee_yearly_salary_fact', 'primary_key',
        surrogate_fact_id IS NULL OR count(*) OVER (PARTITION BY phase, surrogate_fact_id) > 1
    FROM fact
    UNION ALL
    SELECT phase, 'employee_yearly_salary_fact', 'foreign_key',
        phase || surrogate_employee_id NOT IN (SELECT phase || surrogate_key FROM all_versions)
        OR phase || surrogate_department_id NOT IN (SELECT phase || surrogate_key FROM all_versions)
        OR phase || surrogate_job_id NOT IN (SELECT phase || surrogate_key FROM all_versions)
        OR phase || surrogate_location_id NOT IN (SELECT phase || surrogate_key FROM all_versions)
        OR surrogate_time_id NOT IN (SELECT surrogate_time_id FROM calendar_days)
    FROM fact
),
rules (table_name, names) AS (
    VALUES
        ('employee_dim', ['primary_key', 'one_current', 'domain', 'pattern']),
        ('department_dim', ['primary_key', 'one_current']),
        ('job_dim', ['primary_key', 'one_current', 'domain']),
        ('location_dim', ['primary_key', 'one_current']),
        ('time_dim', ['primary_key']),
        ('employee_yearly_salary_fact', ['primary_key', 'foreign_key'])
)
SELECT
    state,
    table_name,
    rule,
    count(checked.rule) AS rows_checked,
    count(*) FILTER (broken) AS violations
FROM (SELECT state, phase, table_name, unnest(names) AS rule FROM states, rules)
LEFT JOIN checked USING (phase, table_name, rule)
GROUP BY ALL
