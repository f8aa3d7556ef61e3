-- Compensation of all years for every region that has a location, in local currency.
-- uses: currencies, load_location_dim, loaded_star
SELECT
    region_name,
    CAST(coalesce(sum(fact.total_compensation), 0) AS DECIMAL(19, 2)) AS total_compensation,
    currencies.currency
FROM (SELECT DISTINCT region_name FROM load_location_dim)
LEFT JOIN currencies USING (region_name)
LEFT JOIN loaded_star AS fact USING (region_name)
GROUP BY ALL
ORDER BY total_compensation DESC, region_name
