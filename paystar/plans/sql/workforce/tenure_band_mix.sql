-- Each department's employees by tenure band.
-- uses: load_department_dim, load_employee_dim
SELECT
    department_id,
    department_name,
    count(*) FILTER (tenure_band = 'Less than 1 year') AS under_1,
    count(*) FILTER (tenure_band = '1-3 years') AS years_1_3,
    count(*) FILTER (tenure_band = '4-6 years') AS years_4_6,
    count(*) FILTER (tenure_band = '7-10 years') AS years_7_10,
    count(*) FILTER (tenure_band = '10+ years') AS over_10,
    count(employee_id) AS headcount
FROM load_department_dim
LEFT JOIN load_employee_dim USING (department_id)
GROUP BY ALL
