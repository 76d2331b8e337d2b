SELECT division_id, region, level, manager,
    CAST(sum(forecast_value) FILTER (lower(product) = 'total') AS DECIMAL(28, 2)) AS supplied,
    CAST(coalesce(sum(forecast_value), 0) - coalesce(supplied, 0) AS DECIMAL(28, 2)) AS computed,
    CAST(supplied - computed AS DECIMAL(28, 2)) AS difference, (difference = 0) IS TRUE AS adds_up
FROM forecast_with_subtotals
GROUP BY division_id, region, level, manager
HAVING bool_or(lower(product) = 'total')
