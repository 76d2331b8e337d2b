SELECT record_id, export_date, sent_at, opp_id, account_id, read_text(opp_type) AS opp_type,
    read_text(type) AS type, read_text(stage) AS stage, read_text(product_flag) AS product_flag,
    read_text(reporting_region) AS reporting_region,
    read_text(reporting_manager) AS reporting_manager,
    read_money(net_new_acv_usd) AS net_new_acv_usd, read_day(close_date) AS close_date
FROM deal_history
