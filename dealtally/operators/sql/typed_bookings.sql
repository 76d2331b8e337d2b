SELECT row_index, opp_id, read_text(opp_name) AS opp_name, account_id, renews_opp_id,
    read_text(opp_type) AS opp_type, read_text(type) AS type, read_text(deal_type) AS deal_type,
    read_text(product_flag) AS product_flag, read_text(reporting_region) AS reporting_region,
    read_text(crm_region) AS crm_region, read_text(reporting_manager) AS reporting_manager,
    read_money(net_new_acv_usd) AS net_new_acv_usd, read_day(close_date) AS close_date,
    read_day(start_date) AS start_date, read_day(created_date) AS created_date,
    read_day(qualified_date) AS qualified_date, read_day(week_start) AS week_start, received_at
FROM bookings
