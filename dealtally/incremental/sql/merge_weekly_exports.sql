SELECT opp_id, record_id, export_date, stage, product_flag, reporting_region, reporting_manager,
    net_new_acv_usd, close_date
FROM weekly_records
QUALIFY export_date = max(export_date) OVER (PARTITION BY opp_id)
    AND (stage IN ('Won', 'Lost')) IS NOT TRUE
