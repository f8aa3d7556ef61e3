-- Each expired key with the current key of the same entity.
-- uses: all_versions
SELECT
    dimension,
    natural_key,
    expired.effective_end_date AS expired_at,
    expired.surrogate_key AS old_key,
    latest.surrogate_key AS new_key
FROM all_versions AS expired
JOIN all_versions AS latest USING (dimension, phase, natural_key)
WHERE latest.is_current AND NOT expired.is_current
