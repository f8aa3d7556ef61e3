-- The location dimension after its accepted batches.
-- uses: load_location_dim, validate_staged_batches
WITH opened AS (
    SELECT * EXCLUDE (effective_end_date, is_current) FROM load_location_dim
    UNION ALL
    SELECT
        md5(concat(
            location_id, street_address, postal_code, city, state_province, country_id,
            country_name, region_id, region_name, batch_at
        )),
        *
    FROM staging_locations
    WHERE batch_at IN (
        SELECT batch_at FROM validate_staged_batches WHERE dimension = 'location' AND accepted
    )
)
SELECT
    *,
    lead(effective_start_date) OVER history AS effective_end_date,
    lead(effective_start_date) OVER history IS NULL AS is_current
FROM opened
WINDOW history AS (PARTITION BY location_id ORDER BY effective_start_date)
