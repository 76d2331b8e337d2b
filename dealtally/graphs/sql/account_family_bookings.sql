WITH RECURSIVE walks(account_id, path, next_id) AS (
    SELECT account_id, [account_id], parent_account_id FROM accounts
    UNION ALL
    SELECT walks.account_id, list_append(path, owner.account_id), owner.parent_account_id
    FROM walks JOIN accounts AS owner ON owner.account_id = next_id
    WHERE NOT list_contains(path, next_id)
), rooted AS (
    SELECT account_id,
        if(list_contains(path, next_id), list_min(path[list_position(path, next_id):]), path[-1])
            AS root_account_id,
        CAST(list_position(path, root_account_id) - 1 AS BIGINT) AS depth
    FROM walks
    QUALIFY len(path) = max(len(path)) OVER (PARTITION BY account_id)
)
SELECT account_id, root_account_id, depth, count(*) OVER family AS family_size,
    CAST(coalesce(booked, 0) AS DECIMAL(28, 2)) AS own_acv,
    CAST(sum(coalesce(booked, 0)) OVER family AS DECIMAL(28, 2)) AS family_acv
FROM rooted
LEFT JOIN (SELECT account_id, sum(amount) AS booked FROM booked_deals GROUP BY ALL)
    USING (account_id)
WINDOW family AS (PARTITION BY root_account_id)
