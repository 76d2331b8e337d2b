SELECT *
FROM booked_deals
WHERE opp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY received_at DESC, row_index DESC) = 1
