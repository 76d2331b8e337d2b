SELECT region, product, month_start, CAST(COLUMNS('_acv$') AS DECIMAL(28, 2))
FROM (
    SELECT region, product, CAST(date_trunc('month', close_date) AS DATE) AS month_start,
        sum(sum(amount)) OVER months - sum(amount) AS opening_acv,
        sum(if(opp_type ILIKE '%net new%', greatest(amount, 0), 0)) AS new_acv,
        sum(if(opp_type ILIKE '%net new%', 0, greatest(amount, 0))) AS expansion_acv,
        sum(least(amount, 0)) AS churn_acv,
        sum(sum(amount)) OVER months AS closing_acv
    FROM booked_deals
    WHERE amount IS NOT NULL AND close_date IS NOT NULL
    GROUP BY region, product, month_start
    WINDOW months AS (PARTITION BY region, product ORDER BY month_start)
)
