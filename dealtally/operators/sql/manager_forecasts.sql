SELECT *, forecast_value AS amount
FROM clean_forecast
WHERE level = 'Manager' AND product IS NOT NULL
