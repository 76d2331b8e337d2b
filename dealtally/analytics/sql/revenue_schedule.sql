WITH covered_days AS (
    SELECT row_index, region, product, amount,
        coalesce(start_date, close_date) + CAST(unnest(range(365)) AS INTEGER) AS day
    FROM booked_deals
    WHERE amount IS NOT NULL AND coalesce(start_date, close_date) IS NOT NULL
)
SELECT month_start, region, product, booking_rows, rounded_ratio(earned, 365, 2) AS revenue
FROM (
    SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, region, product,
        count(DISTINCT row_index) AS booking_rows, sum(amount) AS earned
    FROM covered_days GROUP BY ALL
)
