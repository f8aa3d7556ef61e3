-- Every location version after the merge. The current one has all of the location's facts.
-- uses: loaded_star, location_versions
SELECT history.*, if(is_current, coalesce(facts, 0), 0) AS fact_rows
FROM location_versions AS history
LEFT JOIN (SELECT location_id, count(*) AS facts FROM loaded_star GROUP BY ALL)
    USING (location_id)
