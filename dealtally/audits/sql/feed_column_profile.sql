SELECT dataset, column_name, CAST(sum(n) AS BIGINT) AS row_count,
    coalesce(max(n) FILTER (value IS NULL), 0) AS missing_count, count(value) AS distinct_count,
    max(length(value)) AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (
    SELECT dataset, column_name, read_text(raw_value) AS value, count(*) AS n
    FROM raw_texts GROUP BY ALL
)
GROUP BY ALL
