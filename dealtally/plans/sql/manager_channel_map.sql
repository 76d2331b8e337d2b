SELECT manager, channel_type, count(*) AS booking_rows FROM booked_deals GROUP BY ALL
