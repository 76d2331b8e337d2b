WITH RECURSIVE teams(leader, member) AS (
    SELECT manager_id, manager_id FROM managers
    UNION
    SELECT leader, manager_id FROM teams JOIN managers ON reports_to = member
), own AS (
    SELECT member, sum(expected) AS expected, sum(booked) AS booked
    FROM quarter_amounts
    JOIN (SELECT manager, min(manager_id) AS member FROM managers GROUP BY ALL) USING (manager)
    GROUP BY member
)
SELECT leader AS manager_id, count(*) AS team_size,
    CAST(coalesce(sum(expected), 0) AS DECIMAL(28, 2)) AS team_forecast,
    CAST(coalesce(sum(booked), 0) AS DECIMAL(28, 2)) AS team_bookings
FROM teams LEFT JOIN own USING (member)
GROUP BY leader
