-- The positive open deals that are expected to close in the quarter.
SELECT *, reporting_region AS region, product_flag AS product, reporting_manager AS manager,
    net_new_acv_usd AS amount
FROM clean_open_deals
WHERE net_new_acv_usd > 0 AND close_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
