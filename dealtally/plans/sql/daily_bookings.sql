SELECT cell.*, calendar_day,
    (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2))
        FROM booked_deals AS deal
        WHERE deal.close_date = calendar_day AND deal.region = cell.region
            AND deal.product = cell.product AND deal.channel_type = cell.channel_type) AS daily_acv
FROM quarter_days,
    (SELECT DISTINCT region, product, channel_type FROM booked_deals WHERE in_quarter) AS cell
