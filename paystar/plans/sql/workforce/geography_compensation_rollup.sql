-- Yearly headcount and compensation in EUR at four levels of geography.
-- uses: loaded_star
SELECT
    year,
    CASE grouping(region_name, country_id, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'all'
    END AS level,
    region_name,
    country_id,
    city,
    count(*) AS headcount,
    CAST(coalesce(sum(total_compensation * rate), 0) AS DECIMAL(24, 5)) AS total_eur,
    count(*) - count(total_compensation * rate) AS without_amount
FROM loaded_star
GROUP BY year, ROLLUP (region_name, country_id, city)
