WITH grid AS (
    SELECT *, unnest(range(1, length + 1)) AS pacing_day
    FROM (
        SELECT DISTINCT period_id, first_day, last_day - first_day + 1 AS length,
            region, product, channel_type
        FROM booked_deals JOIN fiscal_periods ON close_date BETWEEN first_day AND last_day
        WHERE kind = 'quarter'
    )
), days AS (
    SELECT *, CAST(coalesce(booked, 0) AS DECIMAL(28, 2)) AS daily_acv
    FROM (SELECT *, first_day + CAST(pacing_day - 1 AS INTEGER) AS calendar_day FROM grid)
    LEFT JOIN (
        SELECT region, product, channel_type, close_date AS calendar_day, sum(amount) AS booked
        FROM booked_deals GROUP BY ALL
    ) USING (region, product, channel_type, calendar_day)
)
SELECT period_id, calendar_day, region, product, channel_type, daily_acv,
    CAST(if(max(daily_acv) OVER (cell ORDER BY calendar_day DESC) > 0,
        sum(daily_acv) OVER (cell ORDER BY calendar_day), NULL)
        AS DECIMAL(28, 2)) AS cumulative_acv,
    pacing_day, CAST(rounded_ratio(pacing_day, length, 3) AS DECIMAL(4, 3)) AS pct_qtr_elapsed
FROM days
WINDOW cell AS (PARTITION BY period_id, region, product, channel_type)
