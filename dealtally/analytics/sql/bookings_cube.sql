SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start,
    grouping(region, product, channel_type, outcome) AS rolled_up,
    region, product, channel_type, outcome, count(*) AS booking_rows,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS net_acv, count(DISTINCT account_id) AS accounts
FROM booked_deals
WHERE close_date IS NOT NULL
GROUP BY quarter_start, CUBE (region, product, channel_type, outcome)
