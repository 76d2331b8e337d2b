SELECT * FROM forecast_with_subtotals WHERE lower(product) IS DISTINCT FROM 'total'
