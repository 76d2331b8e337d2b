WITH records(extract_name, fields) AS (
    SELECT 'forecast', [region, level, manager, product, forecast_value::VARCHAR, dq_flag, dq_check]
    FROM clean_forecast
    UNION ALL
    SELECT 'targets',
        [region, hierarchy, status, type, product, net_new_acv_target::VARCHAR, dq_flag, dq_check]
    FROM clean_targets
    UNION ALL
    SELECT 'forecast_attainment',
        [region, product, channel_type] || [forecast, target, attainment_ratio]::VARCHAR[]
    FROM forecast_attainment
    UNION ALL
    SELECT 'open_deal_coverage',
        [region, product, channel_type] || [open_acv, bookings, target, coverage_ratio]::VARCHAR[]
    FROM open_deal_coverage
)
SELECT extract_name, array_to_string([
    CASE
        WHEN field IS NULL THEN 'NULL'
        WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
        ELSE field
    END FOR field IN fields], ',') AS line
FROM records
