SELECT DATE '2025-04-01' + CAST(n - 1 AS INTEGER) AS calendar_day, n AS pacing_day
FROM range(1, 92) AS days(n)
