SELECT region, product, channel_type, CAST(sum(target) AS DECIMAL(28, 2)) AS target
FROM (
    SELECT * REPLACE (unnest([region, 'GLOBAL']) AS region)
    FROM targets_supplied_global
    WHERE region <> 'GLOBAL' AND lower(product) <> 'total'
)
GROUP BY ALL
