SELECT opp_id, status, account_id, product_flag AS product, reporting_manager AS manager,
    net_new_acv_usd AS acv, close_date, first_export, last_export, last_stage,
    CASE status
        WHEN 'booked' THEN has_open_row OR last_stage = 'Lost'
        WHEN 'open' THEN last_stage IN ('Won', 'Lost')
    END IS TRUE AS conflict
FROM (
    SELECT *, bool_or(status = 'open') OVER (PARTITION BY opp_id) AS has_open_row
    FROM (
        SELECT 1 AS priority, 'booked' AS status, * FROM typed_bookings
        UNION ALL BY NAME
        SELECT 2 AS priority, 'open' AS status, * FROM clean_open_deals
        UNION ALL BY NAME
        SELECT 3 AS priority, *,
            CASE stage WHEN 'Lost' THEN 'lost' WHEN 'Won' THEN 'won_unbooked' ELSE 'vanished' END
                AS status
        FROM typed_history
    )
    WHERE opp_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY opp_id
        ORDER BY priority, received_at DESC, row_index DESC, export_date DESC, record_id DESC)
)
LEFT JOIN (
    SELECT opp_id, min(export_date) AS first_export, max(export_date) AS last_export,
        last(stage ORDER BY export_date) AS last_stage
    FROM weekly_records
    GROUP BY opp_id
) USING (opp_id)
