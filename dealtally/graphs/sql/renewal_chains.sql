WITH RECURSIVE chains(origin_opp_id, opp_id, steps) AS (
    SELECT opp_id, opp_id, 0 FROM latest_bookings
    WHERE (renews_opp_id IN (SELECT opp_id FROM latest_bookings)) IS NOT TRUE
    UNION ALL
    SELECT origin_opp_id, renewal.opp_id, steps + 1
    FROM chains JOIN latest_bookings AS renewal ON renewal.renews_opp_id = chains.opp_id
)
SELECT origin_opp_id, count(*) AS deals, CAST(max(steps) AS BIGINT) AS depth,
    CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS net_acv,
    max(close_date) AS last_close_date, bool_or(amount < 0) IS TRUE AS churned
FROM chains JOIN latest_bookings USING (opp_id)
GROUP BY origin_opp_id
