SELECT row_index, opp_name, opp_type, reporting_region, net_new_acv_usd, close_date, dq_flag,
    outcome, dq_check, len(string_split(dq_flag, '; ')) - 1 AS issue_count
FROM clean_bookings
