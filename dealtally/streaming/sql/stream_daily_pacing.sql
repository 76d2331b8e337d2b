SELECT region, product, channel_type, close_date AS calendar_day, count(*) AS booking_rows,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS daily_acv,
    CAST(sum(daily_acv) OVER (PARTITION BY region, product, channel_type ORDER BY close_date)
        AS DECIMAL(28, 2)) AS cumulative_acv
FROM booked_deals
WHERE in_quarter AND region IS NOT NULL AND product IS NOT NULL AND channel_type IS NOT NULL
GROUP BY region, product, channel_type, close_date
