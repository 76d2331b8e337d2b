SELECT opp_id, min(export_date) OVER deal AS first_export, export_date AS last_export, stage,
    net_new_acv_usd AS open_acv, close_date, max(net_new_acv_usd) OVER deal AS peak_acv,
    arg_max(stage, progress) OVER deal AS furthest_stage,
    (progress < max(progress) OVER deal) IS TRUE AS fell_back
FROM (
    SELECT *,
        list_position(['Prospect', 'Qualify', 'Propose', 'Negotiate', 'Commit'], stage) AS progress
    FROM typed_history WHERE opp_id IS NOT NULL
)
WINDOW deal AS (PARTITION BY opp_id)
QUALIFY row_number() OVER (deal ORDER BY export_date DESC, record_id DESC) = 1
