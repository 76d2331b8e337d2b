SELECT opp_id, count(*) AS row_count,
    count(DISTINCT row(opp_name, account_id, renews_opp_id, opp_type, type, deal_type, product_flag,
        reporting_region, crm_region, reporting_manager, net_new_acv_usd, close_date, start_date,
        created_date, qualified_date, week_start)) AS versions,
    max(row_index) FILTER (age = 1) AS kept_row_index,
    CAST(coalesce(sum(net_new_acv_usd) FILTER (age > 1), 0) AS DECIMAL(28, 2)) AS surplus_acv
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY opp_id ORDER BY received_at DESC, row_index DESC) AS age
    FROM typed_bookings WHERE opp_id IS NOT NULL
)
GROUP BY opp_id
HAVING count(*) > 1
