SELECT reporting_manager AS manager,
    CASE
        WHEN age BETWEEN 0 AND 30 THEN '0-30'
        WHEN age BETWEEN 31 AND 60 THEN '31-60'
        WHEN age BETWEEN 61 AND 90 THEN '61-90'
        WHEN age >= 91 THEN '91+'
        ELSE 'unknown'
    END AS age_band,
    count(*) AS deals, CAST(sum(net_new_acv_usd) AS DECIMAL(28, 2)) AS open_acv,
    count(*) FILTER (overdue) AS overdue_deals,
    CAST(sum(if(overdue, net_new_acv_usd, 0)) AS DECIMAL(28, 2)) AS overdue_acv
FROM (SELECT *, DATE '2025-06-02' - created_date AS age, close_date < DATE '2025-06-02' AS overdue
    FROM clean_open_deals WHERE net_new_acv_usd > 0)
GROUP BY ALL
