WITH weeks AS (
    SELECT export_date, reporting_region AS region, product_flag AS product,
        CAST(sum(net_new_acv_usd) AS DECIMAL(28, 2)) AS open_acv
    FROM weekly_records
    WHERE net_new_acv_usd > 0 AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
        AND (stage IN ('Won', 'Lost')) IS NOT TRUE AND product_flag IS NOT NULL
        AND reporting_region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH')
    GROUP BY ALL
)
SELECT *, rounded_ratio(open_acv, target - bookings, 2) AS coverage_ratio
FROM (
    SELECT *,
        (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) FROM booked_deals AS deal
            WHERE deal.region = weeks.region AND deal.product = weeks.product AND in_quarter
                AND received_at < export_date) AS bookings,
        (SELECT CAST(sum(net_new_acv_target) AS DECIMAL(28, 2)) FROM clean_targets AS goal
            WHERE goal.region = weeks.region AND goal.product = weeks.product) AS target
    FROM weeks
)
