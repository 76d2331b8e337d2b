SELECT *,
    if(net_new_acv_usd > 0, '', 'Pipeline ACV is zero or negative, which is invalid; ') AS dq_flag,
    if(net_new_acv_usd > 0, 'Pass', 'Failed') AS dq_check
FROM (
    SELECT row_index, opp_id, read_text(opp_name) AS opp_name, account_id,
        read_text(opp_type) AS opp_type, read_text(type) AS type, read_text(stage) AS stage,
        read_text(product_flag) AS product_flag, read_text(reporting_region) AS reporting_region,
        read_text(reporting_manager) AS reporting_manager,
        read_money(net_new_acv_usd) AS net_new_acv_usd, read_day(close_date) AS close_date,
        read_day(start_date) AS start_date, read_day(created_date) AS created_date,
        read_day(qualified_date) AS qualified_date, read_day(week_start) AS week_start,
        read_text(next_step) AS next_step
    FROM open_deals
)
