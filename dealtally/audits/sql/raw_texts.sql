-- One row for every text field of the four raw feeds.
SELECT 'bookings' AS dataset, row_index, column_name, raw_value
FROM bookings UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_index, opp_id, account_id, renews_opp_id, received_at))))
UNION ALL
SELECT 'open_deals', row_index, column_name, raw_value
FROM open_deals UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_index, opp_id, account_id))))
UNION ALL
SELECT 'forecast', row_index, column_name, raw_value
FROM forecast UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_index, division_id))))
UNION ALL
SELECT 'targets', row_index, column_name, raw_value
FROM targets UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    COLUMNS(* EXCLUDE (row_index, division_id))))
