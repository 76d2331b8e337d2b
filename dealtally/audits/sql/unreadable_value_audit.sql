SELECT dataset, column_name, raw_value, count(*) AS row_count, min(row_index) AS first_row_index
FROM raw_texts
WHERE read_text(raw_value) IS NOT NULL AND CASE
    WHEN column_name IN ('net_new_acv_usd', 'forecast_value', 'net_new_acv_target')
        THEN read_money(raw_value) IS NULL
    WHEN column_name LIKE '%date' OR column_name = 'week_start' THEN read_day(raw_value) IS NULL
END
GROUP BY ALL
