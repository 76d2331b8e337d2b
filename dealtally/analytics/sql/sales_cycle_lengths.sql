SELECT CAST(date_trunc('quarter', close_date) AS DATE) AS quarter_start, region, product,
    count(*) AS deals, avg(close_date - created_date) AS mean_days,
    list_sort(list(close_date - created_date))[(count(*) + 1) // 2] AS median_days,
    list_sort(list(close_date - created_date))[(9 * count(*) + 9) // 10] AS p90_days,
    avg(qualified_date - created_date) FILTER (qualified_date BETWEEN created_date AND close_date)
        AS mean_days_to_qualify
FROM booked_deals
WHERE amount > 0 AND renews_opp_id IS NULL AND created_date <= close_date
GROUP BY quarter_start, region, product
