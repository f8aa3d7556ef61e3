-- Yearly headcount, hires and compensation per region, with the change from the year before.
-- uses: currencies, loaded_star
WITH yearly AS (
    SELECT
        region_name,
        year,
        count(*) AS headcount,
        count(*) FILTER (year(hire_date) = year) AS hires,
        CAST(coalesce(sum(total_compensation), 0) AS DECIMAL(19, 2)) AS total_compensation
    FROM loaded_star
    GROUP BY ALL
)
SELECT
    yearly.*,
    CAST(yearly.total_compensation * rate AS DECIMAL(24, 5)) AS total_eur,
    CAST(yearly.total_compensation - earlier.total_compensation AS DECIMAL(20, 2))
        AS change_from_prior
FROM yearly
LEFT JOIN currencies ON currencies.region_name = yearly.region_name
LEFT JOIN yearly AS earlier
    ON earlier.region_name = yearly.region_name AND earlier.year = yearly.year - 1
