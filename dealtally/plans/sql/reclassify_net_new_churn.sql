WITH judged AS (
    SELECT cleaned.* REPLACE (typed.opp_type AS opp_type),
        typed.net_new_acv_usd < 0 AND typed.opp_type ILIKE '%net new%' AS retyped,
        typed.net_new_acv_usd < 0 AND (retyped OR (typed.opp_type ILIKE '%churn%') IS NOT TRUE)
            AS unmarked
    FROM clean_bookings AS cleaned
    JOIN typed_bookings AS typed USING (row_index)
), flagged AS (
    SELECT row_index, opp_name, if(retyped, 'Renewal', opp_type) AS opp_type, reporting_region,
        net_new_acv_usd,
        concat(
            split_part(dq_flag, 'Deal type changed', 1),
            if(retyped,
                'Deal type changed from ''Net New'' to ''Renewal'' due to churn status; ', ''),
            if(unmarked, 'ACV is negative, but opportunity is not marked as churn; ', '')
        ) AS dq_flag,
        outcome
    FROM judged
)
SELECT *, if(dq_flag = '', 'Pass', 'Failed') AS dq_check FROM flagged
