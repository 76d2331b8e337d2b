SELECT dataset, reporting_manager AS manager, count(*) AS row_count,
    count(*) FILTER (dq_check = 'Failed') AS failed_rows,
    CAST(sum(len(string_split(dq_flag, '; ')) - 1) AS BIGINT) AS issue_count,
    failed_rows / row_count AS failed_share,
    CAST(coalesce(sum(abs(net_new_acv_usd)) FILTER (dq_check = 'Failed'), 0) AS DECIMAL(28, 2))
        AS failed_acv
FROM (
    SELECT 'bookings' AS dataset, * FROM clean_bookings
    UNION ALL BY NAME
    SELECT 'open_deals' AS dataset, * FROM clean_open_deals
)
GROUP BY dataset, reporting_manager
