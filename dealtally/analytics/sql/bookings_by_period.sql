SELECT period_id, period_name, region, product, channel_type, count(*) AS booking_rows,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS bookings
FROM booked_deals
JOIN fiscal_periods ON close_date BETWEEN first_day AND last_day
GROUP BY ALL
