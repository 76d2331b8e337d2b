SELECT row_index, opp_id, amount AS booked_acv, export_date, stage,
    record.net_new_acv_usd AS expected_acv,
    CAST(amount AS DECIMAL(27, 2)) - record.net_new_acv_usd AS acv_change,
    booking.close_date - record.close_date AS days_late
FROM booked_deals AS booking
JOIN typed_history AS record USING (opp_id)
WHERE booking.close_date - export_date >= 28
QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY export_date DESC, record_id DESC) = 1
