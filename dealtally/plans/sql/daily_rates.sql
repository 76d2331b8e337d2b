SELECT region, product, channel_type, rounded_ratio(forecast, 91, 3) AS forecast_value,
    rounded_ratio(target, 91, 3) AS target_value
FROM (
    SELECT region, product, 'Direct' AS channel_type, sum(amount) AS forecast
    FROM manager_forecasts GROUP BY ALL
)
FULL JOIN (
    SELECT region, product, type AS channel_type, sum(net_new_acv_target) AS target
    FROM clean_targets WHERE lower(region) <> 'global' GROUP BY ALL
) USING (region, product, channel_type)
