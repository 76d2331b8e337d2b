SELECT division_id, region, product,
    CAST(sum(forecast_value) FILTER (level = 'Region') AS DECIMAL(28, 2)) AS region_forecast,
    CAST(sum(forecast_value) FILTER (level = 'Manager') AS DECIMAL(28, 2)) AS manager_forecast,
    count(DISTINCT manager) FILTER (level = 'Manager') AS managers,
    CAST(region_forecast - manager_forecast AS DECIMAL(28, 2)) AS difference
FROM clean_forecast
WHERE level IN ('Region', 'Manager')
GROUP BY division_id, region, product
