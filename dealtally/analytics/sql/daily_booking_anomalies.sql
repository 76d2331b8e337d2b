WITH days AS (
    SELECT region, product, day,
        (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM booked_deals AS deal
            WHERE deal.region = active.region AND deal.product = active.product
                AND close_date = day) AS acv
    FROM (SELECT DISTINCT region, product FROM booked_deals WHERE in_quarter) AS active,
        (SELECT DATE '2025-04-01' + CAST(n AS INTEGER) AS day FROM range(-28, 91) AS numbers(n))
)
SELECT region, product, today.day AS calendar_day, today.acv AS daily_acv,
    avg(earlier.acv) AS baseline_mean, stddev_samp(earlier.acv) AS baseline_sd,
    if(count(DISTINCT earlier.acv) > 1, (today.acv - baseline_mean) / baseline_sd, NULL) AS z_score,
    (abs(z_score) > 3) IS TRUE AS is_anomaly
FROM days AS today
JOIN days AS earlier USING (region, product)
WHERE today.day >= DATE '2025-04-01' AND today.day - earlier.day BETWEEN 1 AND 28
GROUP BY region, product, today.day, today.acv
