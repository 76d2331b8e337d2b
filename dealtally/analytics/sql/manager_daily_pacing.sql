WITH days AS (
    SELECT manager, calendar_day, pacing_day,
        (SELECT coalesce(sum(amount), 0) FROM booked_deals AS deal
            WHERE deal.manager = active.manager AND close_date = calendar_day) AS booked,
        (SELECT sum(amount) FROM manager_forecasts AS line
            WHERE line.manager = active.manager) AS expected
    FROM quarter_days, (SELECT DISTINCT manager FROM booked_deals WHERE in_quarter) AS active
    WHERE manager IS NOT NULL
)
SELECT manager, calendar_day, CAST(booked AS DECIMAL(28, 2)) AS daily_acv,
    CAST(sum(booked) OVER (PARTITION BY manager ORDER BY calendar_day) AS DECIMAL(28, 2))
        AS cumulative_acv,
    rounded_ratio(expected * pacing_day, 91, 2) AS forecast_to_date,
    CAST(cumulative_acv - forecast_to_date AS DECIMAL(28, 2)) AS ahead_by
FROM days
