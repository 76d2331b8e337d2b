WITH exports AS (
    SELECT export_date, row_number() OVER (ORDER BY export_date) AS week
    FROM deal_history GROUP BY export_date
), valued AS (
    SELECT opp_id, week, stage,
        (close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30') IS TRUE AS due,
        if(due AND net_new_acv_usd > 0 AND (stage IN ('Won', 'Lost')) IS NOT TRUE,
            net_new_acv_usd, 0) AS value
    FROM weekly_records JOIN exports USING (export_date)
), changes AS (
    SELECT coalesce(new.week, old.week + 1) AS week,
        coalesce(new.value, 0) - coalesce(old.value, 0) AS change,
        CASE
            WHEN new.stage IN ('Won', 'Lost') THEN lower(new.stage)
            WHEN new.opp_id IS NULL THEN 'dropped'
            WHEN old.opp_id IS NULL THEN 'added'
            WHEN NOT new.due THEN 'slipped'
            WHEN NOT old.due THEN 'pulled_in'
            ELSE 'resized'
        END AS movement
    FROM valued AS new
    FULL JOIN valued AS old ON new.opp_id = old.opp_id AND new.week = old.week + 1
)
SELECT export_date, movement, count(*) AS deals, CAST(sum(change) AS DECIMAL(28, 2)) AS acv_change
FROM changes JOIN exports USING (week)
WHERE change <> 0 AND week > 1
GROUP BY ALL
