-- Compensation of all years in EUR after the merges, ordered by the local total.
-- uses: currencies, location_versions, merged_star
WITH totals AS (
    SELECT region_name, CAST(coalesce(sum(total_compensation), 0) AS DECIMAL(19, 2)) AS local_total
    FROM (SELECT DISTINCT region_name FROM location_versions)
    LEFT JOIN merged_star USING (region_name)
    GROUP BY ALL
)
SELECT
    region_name, CAST(local_total * rate AS DECIMAL(24, 5)) AS total_compensation, 'EUR' AS currency
FROM totals
LEFT JOIN currencies USING (region_name)
ORDER BY local_total DESC, region_name
