SELECT row_index, region, product, manager, coalesce(channel_type, 'UNKNOWN') AS channel_type,
    amount AS open_acv, count(*) OVER (PARTITION BY row_index) AS copies
FROM due_open_deals
LEFT JOIN manager_channel_map USING (manager)
