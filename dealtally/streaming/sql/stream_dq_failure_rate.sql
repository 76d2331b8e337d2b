SELECT window_start, region, count(*) AS row_count,
    count(*) FILTER (dq_check = 'Failed') AS failed_rows, failed_rows / row_count AS failed_share
FROM (SELECT *, CAST(received_at AS DATE) - CAST(unnest(range(7)) AS INTEGER) AS window_start
    FROM booked_deals)
GROUP BY window_start, region
