SELECT *, CAST(open_acv * (channel_count - 1) AS DECIMAL(28, 2)) AS extra_open_acv,
    CAST(forecast * (channel_count - 1) AS DECIMAL(28, 2)) AS extra_forecast
FROM (
    SELECT manager, count(*) AS channel_count,
        (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM due_open_deals AS deal
            WHERE deal.manager = lookup.manager) AS open_acv,
        (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM manager_forecasts AS line
            WHERE line.manager = lookup.manager
                AND line.region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH')) AS forecast
    FROM manager_channel_map AS lookup
    WHERE manager IS NOT NULL
    GROUP BY manager
    HAVING count(*) > 1
)
