WITH sorted AS (
    SELECT row_index, amount, CASE
        WHEN close_date IS NULL THEN 'no_date'
        WHEN NOT in_quarter THEN 'outside_period'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN region IS NULL OR product IS NULL OR channel_type IS NULL THEN 'null_key'
        WHEN close_date <= last_booking_date THEN 'shown'
        ELSE 'after_cutoff'
    END AS bucket
    FROM booked_deals
    LEFT JOIN (SELECT * FROM bookings_by_cell WHERE NOT is_rollup)
        USING (region, product, channel_type)
)
SELECT bucket, count(row_index) AS row_count,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
FROM (SELECT unnest(['no_date', 'outside_period', 'no_amount', 'null_key', 'after_cutoff', 'shown'])
    AS bucket)
LEFT JOIN sorted USING (bucket)
GROUP BY bucket
