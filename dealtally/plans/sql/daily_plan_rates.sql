SELECT *
FROM daily_rates
WHERE region IS NOT NULL AND lower(product) <> 'total' AND channel_type IS NOT NULL
