SELECT *, CAST(target - bookings AS DECIMAL(28, 2)) AS gap,
    rounded_ratio(bookings, target, 2) AS booked_ratio
FROM (
    SELECT region, product, CAST(coalesce(sum(booked), 0) AS DECIMAL(28, 2)) AS bookings,
        CAST(coalesce(sum(due), 0) AS DECIMAL(28, 2)) AS open_acv,
        CAST(coalesce(sum(expected), 0) AS DECIMAL(28, 2)) AS forecast,
        CAST(coalesce(sum(goal), 0) AS DECIMAL(28, 2)) AS target
    FROM quarter_amounts
    WHERE region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH') AND lower(product) <> 'total'
    GROUP BY region, product
)
