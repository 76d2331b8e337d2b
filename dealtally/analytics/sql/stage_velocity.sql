SELECT product, stage, len(ended) AS ended_stays, len(ongoing) AS ongoing_stays,
    ended[(len(ended) + 1) // 2] AS median_days,
    ended[(9 * len(ended) + 9) // 10] AS p90_days,
    len([days FOR days IN ongoing IF days > ended[(9 * len(ended) + 9) // 10]]) AS stalled_stays
FROM (
    SELECT product, stage,
        list_sort(coalesce(list(left_on - export_date) FILTER (left_on IS NOT NULL), [])) AS ended,
        coalesce(list(last_seen - export_date) FILTER (left_on IS NULL), []) AS ongoing
    FROM (
        SELECT *, lead(export_date) OVER (PARTITION BY opp_id ORDER BY export_date) AS left_on
        FROM (
            SELECT opp_id, export_date, stage, product_flag AS product,
                max(export_date) OVER (PARTITION BY opp_id) AS last_seen
            FROM weekly_records
            WHERE stage IS NOT NULL
            QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY opp_id ORDER BY export_date)
        )
    )
    WHERE stage NOT IN ('Won', 'Lost')
    GROUP BY product, stage
)
