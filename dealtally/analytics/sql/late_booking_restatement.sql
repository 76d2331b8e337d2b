SELECT CAST(date_trunc('month', close_date) AS DATE) AS month_start, region,
    CAST(coalesce(sum(amount) FILTER (NOT late), 0) AS DECIMAL(28, 2)) AS reported_acv,
    CAST(coalesce(sum(amount) FILTER (late), 0) AS DECIMAL(28, 2)) AS late_acv,
    CAST(reported_acv + late_acv AS DECIMAL(28, 2)) AS restated_acv,
    count(*) FILTER (late) AS late_rows,
    max(CAST(received_at AS DATE) - close_date) FILTER (late) AS max_days_late
FROM (SELECT *, date_trunc('month', received_at) > date_trunc('month', close_date) AS late
    FROM booked_deals WHERE close_date IS NOT NULL)
GROUP BY month_start, region
