WITH goals AS (
    SELECT region, product, channel_type, CAST(sum(amount) AS DECIMAL(28, 2)) AS target
    FROM leaf_targets GROUP BY ALL HAVING sum(amount) > 0
), so_far AS (
    SELECT *,
        sum(amount) OVER (PARTITION BY region, product, channel_type ORDER BY close_date) AS running
    FROM booked_deals WHERE in_quarter AND close_date <= DATE '2025-06-01'
), progress AS (
    SELECT region, product, channel_type, target,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS booked,
        CAST(greatest(target - booked, 0) AS DECIMAL(28, 2)) AS remaining,
        min(close_date) FILTER (running >= target) AS reached_on
    FROM goals LEFT JOIN so_far USING (region, product, channel_type)
    GROUP BY region, product, channel_type, target
)
SELECT * EXCLUDE (reached_on), rounded_ratio(remaining, 29, 2) AS required_daily_acv, reached_on
FROM progress
