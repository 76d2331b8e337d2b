SELECT region, product, type AS channel_type,
    CAST(sum(net_new_acv_target) AS DECIMAL(28, 2)) AS target
FROM clean_targets
WHERE region IS NOT NULL AND product <> 'Total'
GROUP BY ALL
