WITH booking_issues AS (
    SELECT *, unnest(string_split(dq_flag, '; ')[:-2]) AS issue FROM clean_bookings
)
SELECT 'bookings' AS dataset, row_index,
    CASE split_part(issue, ' ', 1)
        WHEN 'Reporting' THEN 'reporting_region'
        WHEN 'Opp' THEN 'opp_name'
        WHEN 'Deal' THEN 'deal_type'
        ELSE 'net_new_acv_usd'
    END AS "column",
    issue,
    CASE split_part(issue, ' ', 1)
        WHEN 'Reporting' THEN reporting_region
        WHEN 'Opp' THEN opp_name
        WHEN 'Deal' THEN deal_type
        ELSE CAST(net_new_acv_usd AS VARCHAR)
    END AS value
FROM booking_issues
UNION ALL
SELECT 'forecast', row_index, 'region', dq_flag[:-3], region
FROM clean_forecast WHERE dq_flag <> ''
UNION ALL
SELECT 'open_deals', row_index, 'net_new_acv_usd', dq_flag[:-3], CAST(net_new_acv_usd AS VARCHAR)
FROM clean_open_deals WHERE dq_flag <> ''
UNION ALL
SELECT 'targets', row_index, 'net_new_acv_target', dq_flag[:-3], CAST(net_new_acv_target AS VARCHAR)
FROM clean_targets WHERE dq_flag <> ''
