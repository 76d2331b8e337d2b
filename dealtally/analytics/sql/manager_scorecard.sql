SELECT *, rounded_ratio(bookings, forecast, 2) AS booked_ratio,
    rank() OVER (ORDER BY bookings DESC) AS bookings_rank
FROM (
    SELECT manager, CAST(coalesce(sum(booked), 0) AS DECIMAL(28, 2)) AS bookings,
        CAST(coalesce(sum(due), 0) AS DECIMAL(28, 2)) AS open_acv,
        CAST(coalesce(sum(expected), 0) AS DECIMAL(28, 2)) AS forecast
    FROM quarter_amounts
    WHERE manager IS NOT NULL
    GROUP BY manager
)
