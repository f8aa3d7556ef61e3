-- Headcount and 2024 compensation in EUR of everyone under each manager.
-- uses: loaded_star, management_bridge
SELECT
    manager_id,
    count(*) AS staff,
    max(distance) AS levels,
    CAST(coalesce(sum(paid), 0) AS DECIMAL(24, 5)) AS total_eur
FROM management_bridge
LEFT JOIN (
    SELECT employee_id, total_compensation * rate AS paid FROM loaded_star WHERE year = 2024
) USING (employee_id)
WHERE distance > 0
GROUP BY ALL
