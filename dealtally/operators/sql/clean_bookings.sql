WITH judged AS (
    SELECT *,
        (reporting_region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH', 'GLOBAL')) IS NOT TRUE
            AS bad_region,
        (net_new_acv_usd < 0) IS TRUE AS negative,
        negative AND (opp_name LIKE 'CHURN%') IS NOT TRUE AS unnamed
    FROM typed_bookings
)
SELECT * EXCLUDE (bad_region, negative, unnamed) REPLACE (
        if(unnamed, 'CHURN - ' || opp_name, opp_name) AS opp_name,
        if(negative, 'Renewal', opp_type) AS opp_type,
        if(bad_region, crm_region, reporting_region) AS reporting_region
    ),
    concat(
        if(bad_region, 'Reporting Region was missing or invalid and was set to CRM Region; ', ''),
        if(unnamed, 'Opp name prefixed with ''CHURN'' to reflect negative ACV; ', ''),
        if(negative, 'Deal type changed from ''Net New'' to ''Renewal'' due to churn status; ', ''),
        if(negative, 'ACV is negative, but opportunity is not marked as churn; ', '')
    ) AS dq_flag,
    if(negative, 'Churn', opp_type) AS outcome,
    if(bad_region OR negative, 'Failed', 'Pass') AS dq_check
FROM judged
