SELECT region, product, channel_type, CAST(sum(amount) AS DECIMAL(28, 2)) AS forecast
FROM (
    SELECT unnest([region, 'GLOBAL']) AS region, product,
        coalesce(channel_type, 'Direct') AS channel_type, amount
    FROM manager_forecasts
    LEFT JOIN manager_channel_map USING (manager)
    WHERE region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH')
)
GROUP BY ALL
