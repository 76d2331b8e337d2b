SELECT deal.row_index, opp_id, deal.reporting_manager AS manager, deal.net_new_acv_usd AS open_acv,
    booking.row_index AS booked_row_index, booking.amount AS booked_acv,
    booking.close_date AS booked_close_date
FROM clean_open_deals AS deal
JOIN latest_bookings AS booking USING (opp_id)
