-- Compensation per department and year before and after the employee merge.
-- uses: loaded_star, restate_employee_facts
WITH compared AS (
    SELECT
        department_id,
        year,
        count(*) AS fact_rows,
        count(*) FILTER (
            loaded.salary <> restated.salary
            OR loaded.bonus IS DISTINCT FROM restated.bonus
            OR loaded.total_compensation IS DISTINCT FROM restated.total_compensation
        ) AS restated_rows,
        CAST(coalesce(sum(loaded.total_compensation), 0) AS DECIMAL(19, 2)) AS total_before,
        CAST(coalesce(sum(restated.total_compensation), 0) AS DECIMAL(19, 2)) AS total_after
    FROM loaded_star AS loaded
    JOIN restate_employee_facts AS restated USING (employee_id, year)
    GROUP BY ALL
)
SELECT *, CAST(total_after - total_before AS DECIMAL(20, 2)) AS difference FROM compared
