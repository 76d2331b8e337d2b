SELECT record_id, row_index, win.opp_id, win.net_new_acv_usd AS won_acv, amount AS booked_acv,
    (win.net_new_acv_usd = amount) IS TRUE AS amounts_agree
FROM stream_dedup_history AS win
LEFT JOIN booked_deals AS booking ON booking.opp_id = win.opp_id
    AND received_at BETWEEN sent_at - INTERVAL 336 HOURS AND sent_at + INTERVAL 336 HOURS
WHERE stage = 'Won' AND win.opp_id IS NOT NULL
