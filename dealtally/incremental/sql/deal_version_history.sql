SELECT opp_id, row_number() OVER deal AS version_no, export_date AS valid_from,
    lead(export_date) OVER deal AS valid_to, stage, reporting_manager, net_new_acv_usd, close_date
FROM (
    SELECT *, row(stage, reporting_manager, net_new_acv_usd, close_date) AS state
    FROM weekly_records
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY opp_id ORDER BY export_date)
)
WINDOW deal AS (PARTITION BY opp_id ORDER BY export_date)
