SELECT account_id, account_name, net_acv, row_number() OVER ranking AS account_rank,
    CAST(sum(net_acv) OVER ranking AS DECIMAL(28, 2)) AS cumulative_acv,
    sum(net_acv) OVER ranking / sum(net_acv) OVER () AS cumulative_share
FROM (SELECT account_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS net_acv
    FROM booked_deals WHERE account_id IS NOT NULL GROUP BY ALL HAVING sum(amount) > 0)
LEFT JOIN accounts USING (account_id)
WINDOW ranking AS (ORDER BY net_acv DESC, account_id)
