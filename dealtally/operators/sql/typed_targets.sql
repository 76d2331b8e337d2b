SELECT row_index, division_id, read_text(region) AS region, read_text(hierarchy) AS hierarchy,
    read_text(status) AS status, read_text(type) AS type, read_text(product) AS product,
    read_money(net_new_acv_target) AS net_new_acv_target
FROM targets
