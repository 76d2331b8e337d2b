-- Cleaned bookings with the names that the reports use.
SELECT *, reporting_region AS region, product_flag AS product, deal_type AS channel_type,
    reporting_manager AS manager, net_new_acv_usd AS amount,
    close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30' AS in_quarter
FROM clean_bookings
