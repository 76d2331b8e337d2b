WITH labelled AS (
    SELECT *, (lower(region) = 'global') IS TRUE AS all_regions,
        (lower(type) = 'total') IS TRUE AS all_types,
        (lower(product) = 'total') IS TRUE AS all_products,
        all_regions OR all_types OR all_products AS is_subtotal
    FROM typed_targets
), compared AS (
    SELECT row_index, division_id, region, type, product, net_new_acv_target AS supplied,
        (SELECT CAST(coalesce(sum(detail.net_new_acv_target), 0) AS DECIMAL(28, 2))
            FROM labelled AS detail
            WHERE NOT detail.is_subtotal AND detail.division_id = line.division_id
                AND (line.all_regions OR detail.region = line.region)
                AND (line.all_types OR detail.type = line.type)
                AND (line.all_products OR detail.product = line.product)) AS computed
    FROM labelled AS line
    WHERE is_subtotal
)
SELECT *, CAST(supplied - computed AS DECIMAL(28, 2)) AS difference,
    (supplied = computed) IS TRUE AS adds_up
FROM compared
