-- Each region's currency and its fixed rate to EUR.
SELECT region_name, currency, CAST(rate AS DECIMAL(4, 3)) AS rate
FROM (
    VALUES
        ('Americas', 'USD', 0.86),
        ('Europe', 'EUR', 1),
        ('Asia', 'CNY', 0.12),
        ('Oceania', 'AUD', 0.56),
        ('Africa', 'ZAR', 0.048)
) AS rates (region_name, currency, rate)
