SELECT region, product, channel_type, CAST(sum(open_acv) AS DECIMAL(28, 2)) AS open_acv
FROM (SELECT * REPLACE (unnest([region, 'GLOBAL']) AS region), unnest([false, true]) AS is_rollup
    FROM attribute_open_deals)
GROUP BY region, product, channel_type, is_rollup
