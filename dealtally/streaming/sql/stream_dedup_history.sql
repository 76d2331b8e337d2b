SELECT DISTINCT record_id, export_date, sent_at, opp_id, stage, net_new_acv_usd, close_date
FROM typed_history
