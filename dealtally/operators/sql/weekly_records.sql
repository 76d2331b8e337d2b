SELECT *
FROM typed_history
WHERE opp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY opp_id, export_date ORDER BY record_id DESC) = 1
