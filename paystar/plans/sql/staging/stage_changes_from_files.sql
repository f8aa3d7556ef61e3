-- The delivered employees who are new or differ from the loaded ones.
-- uses: load_employee_dim, load_employee_files
SELECT
    * EXCLUDE (
        surrogate_employee_id, tenure_band, effective_start_date, effective_end_date, is_current
    ),
    if(employee_id IN (SELECT employee_id FROM load_employee_dim), 'changed', 'new') AS change_type
FROM (SELECT * FROM load_employee_files EXCEPT SELECT * FROM load_employee_dim)
