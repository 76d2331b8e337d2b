SELECT calendar_day, region, product, channel_type, daily_acv, forecast_value, target_value,
    CAST(if(max(daily_acv) OVER (cell ORDER BY calendar_day DESC) > 0,
        sum(daily_acv) OVER (cell ORDER BY calendar_day), NULL)
        AS DECIMAL(28, 2)) AS cumulative_acv,
    pacing_day, CAST(rounded_ratio(pacing_day, 91, 3) AS DECIMAL(4, 3)) AS pct_qtr_elapsed
FROM daily_bookings
JOIN quarter_days USING (calendar_day)
LEFT JOIN daily_rates USING (region, product, channel_type)
WINDOW cell AS (PARTITION BY region, product, channel_type)
