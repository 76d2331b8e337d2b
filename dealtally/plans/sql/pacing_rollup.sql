SELECT *, CAST(pct_qtr_elapsed * max(cumulative_acv) OVER () AS DECIMAL(38, 6)) AS linear_pace_acv
FROM (
    SELECT calendar_day, CAST(booked AS DECIMAL(28, 2)) AS daily_acv,
        CAST(sum(booked) OVER (ORDER BY calendar_day) AS DECIMAL(28, 2)) AS cumulative_acv,
        pacing_day, CAST(rounded_ratio(pacing_day, 91, 4) AS DECIMAL(5, 4)) AS pct_qtr_elapsed
    FROM (SELECT calendar_day, sum(daily_acv) AS booked FROM daily_bookings GROUP BY ALL)
    JOIN quarter_days USING (calendar_day)
)
