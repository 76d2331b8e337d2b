WITH RECURSIVE identifiers AS (
    SELECT account_id, kind,
        nullif(trim(regexp_replace(lower(text), ' +', ' ', 'g'), ' '), '') AS value
    FROM accounts UNPIVOT (text FOR kind IN (account_name, web_domain))
), links AS (
    SELECT one.account_id AS reached, other.account_id AS neighbour
    FROM identifiers AS one JOIN identifiers AS other USING (kind, value)
), reach(account_id, reached) AS (
    SELECT account_id, account_id FROM accounts
    UNION
    SELECT account_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT account_id, min(reached) AS master_account_id, count(*) AS group_size
FROM reach
GROUP BY account_id
