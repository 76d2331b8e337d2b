SELECT opp_id, row_index, opp_name, reporting_region, product_flag, deal_type, net_new_acv_usd,
    close_date, received_at, dq_check
FROM latest_bookings
