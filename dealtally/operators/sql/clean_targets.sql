SELECT *,
    if(net_new_acv_target > 0, '', 'Target ACV is missing or not positive; ') AS dq_flag,
    if(net_new_acv_target > 0, 'Pass', 'Failed') AS dq_check
FROM typed_targets
WHERE lower(type) IS DISTINCT FROM 'total'
