SELECT region, product, coalesce(channel, 'UNKNOWN') AS channel_type,
    sum(amount * coalesce(portion, 1)) AS open_acv
FROM due_open_deals
LEFT JOIN (
    SELECT manager, channel_type AS channel,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY manager) AS portion
    FROM booked_deals WHERE amount > 0 AND channel_type IS NOT NULL
    GROUP BY manager, channel_type
) USING (manager)
GROUP BY ALL
