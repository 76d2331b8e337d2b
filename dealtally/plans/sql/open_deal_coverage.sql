SELECT region, product, channel_type, open_acv, booked AS bookings, coalesce(goal, 0) AS target,
    rounded_ratio(open_acv, goal - booked, 2) AS coverage_ratio
FROM (
    SELECT region, product, channel_type, open_acv, coalesce(bookings, 0) AS booked, target AS goal
    FROM open_acv_by_cell
    LEFT JOIN bookings_by_cell USING (region, product, channel_type)
    LEFT JOIN targets_supplied_global USING (region, product, channel_type)
)
