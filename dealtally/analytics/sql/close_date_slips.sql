SELECT opp_id, count(*) AS exports, first(close_date ORDER BY export_date) AS first_close_date,
    last(close_date ORDER BY export_date) AS last_close_date,
    count(*) FILTER (close_date > earlier) AS slips,
    CAST(sum(if(close_date > earlier, close_date - earlier, 0)) AS BIGINT) AS days_slipped,
    count(*) FILTER (date_diff('quarter', earlier, close_date) > 0) AS quarter_slips
FROM (
    SELECT *, lag(close_date) OVER (PARTITION BY opp_id ORDER BY export_date) AS earlier
    FROM weekly_records
    WHERE close_date IS NOT NULL AND (stage IN ('Won', 'Lost')) IS NOT TRUE
)
GROUP BY opp_id
