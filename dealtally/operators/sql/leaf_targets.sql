SELECT region, product, type AS channel_type, net_new_acv_target AS amount
FROM clean_targets
WHERE lower(region) <> 'global' AND lower(product) <> 'total' AND type IS NOT NULL
