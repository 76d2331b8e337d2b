SELECT region, product, channel_type, is_rollup, CAST(sum(n) AS BIGINT) AS booking_rows,
    CAST(sum(acv) AS DECIMAL(28, 2)) AS bookings,
    max(close_date) FILTER (acv > 0) AS last_booking_date
FROM (
    SELECT region, product, channel_type, is_rollup, close_date, count(*) AS n, sum(amount) AS acv
    FROM (SELECT * REPLACE (unnest([region, 'GLOBAL']) AS region),
            unnest([false, true]) AS is_rollup
        FROM booked_deals WHERE in_quarter)
    GROUP BY ALL
)
GROUP BY ALL
