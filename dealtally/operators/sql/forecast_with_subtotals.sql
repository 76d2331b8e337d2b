SELECT row_index, division_id, if(is_valid, region, read_text(crm_region)) AS region,
    read_text(level) AS level, read_text(manager) AS manager, read_text(product) AS product,
    read_money(forecast_value) AS forecast_value, read_text(crm_region) AS crm_region,
    if(is_valid, '', 'Region was invalid and imputed from CRM Region; ') AS dq_flag,
    if(is_valid, 'Pass', 'Failed') AS dq_check
FROM (
    SELECT *, region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH', 'GLOBAL') AS is_valid
    FROM forecast
)
