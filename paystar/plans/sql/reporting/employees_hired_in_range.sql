-- The employees with facts who were hired from 2005 to 2018.
-- uses: build_salary_fact, load_employee_dim
SELECT employee_id, full_name
FROM load_employee_dim
SEMI JOIN build_salary_fact USING (employee_id)
WHERE hire_date >= DATE '2005-01-01' AND hire_date < DATE '2019-01-01'
