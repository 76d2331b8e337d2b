WITH deals AS (
    SELECT region, product, amount, in_quarter,
        close_date - if(in_quarter, DATE '2025-04-01', DATE '2024-04-01') + 1 AS day_number
    FROM booked_deals
    WHERE region IS NOT NULL AND product IS NOT NULL
        AND (in_quarter OR close_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30')
)
SELECT *,
    if(last_year_acv > 0, rounded_ratio(cumulative_acv, last_year_acv, 2), NULL) AS growth_ratio
FROM (
    SELECT region, product, pacing_day,
        CAST(coalesce(sum(amount) FILTER (day_number <= pacing_day AND in_quarter), 0)
            AS DECIMAL(28, 2)) AS cumulative_acv,
        CAST(coalesce(sum(amount) FILTER (day_number <= pacing_day AND NOT in_quarter), 0)
            AS DECIMAL(28, 2)) AS last_year_acv
    FROM quarter_days, deals
    GROUP BY region, product, pacing_day
)
