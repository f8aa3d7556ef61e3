-- The first version of every location that can be loaded, with its country and region.
SELECT
    md5(concat(
        location_id, street_address, postal_code, city, state_province, country_id, country_name,
        region_id, region_name, '2026-01-01 00:00:00'
    )) AS surrogate_location_id,
    *,
    TIMESTAMP '2026-01-01 00:00:00' AS effective_start_date,
    CAST(NULL AS TIMESTAMP) AS effective_end_date,
    true AS is_current
FROM (
    SELECT DISTINCT locations.*, country_name, region_id, region_name
    FROM locations
    JOIN countries USING (country_id)
    JOIN regions USING (region_id)
    WHERE location_id IS NOT NULL
        AND length(street_address) <= 40 AND length(postal_code) <= 12 AND length(city) <= 30
        AND length(state_province) <= 25 AND length(country_id) <= 2
        AND length(country_name) <= 52 AND length(region_name) <= 25
)
QUALIFY count(*) OVER (PARTITION BY location_id) = 1
