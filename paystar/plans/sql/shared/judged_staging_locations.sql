-- Every staged location row with the first rule it breaks.
SELECT
    *,
    CASE
        WHEN location_id || street_address || postal_code || city || state_province || country_id
            || country_name || region_id || region_name IS NULL THEN 'missing'
        WHEN length(street_address) > 40 OR length(postal_code) > 12 OR length(city) > 30
            OR length(state_province) > 25 OR length(country_id) > 2 OR length(country_name) > 52
            OR length(region_name) > 25 THEN 'too_long'
    END AS reason
FROM staging_locations
