SELECT *, rounded_ratio(forecast, target, 2) AS attainment_ratio
FROM forecast_by_cell
LEFT JOIN targets_computed_global USING (region, product, channel_type)
