WITH deals AS (
    SELECT account_id, amount, CAST(date_trunc('quarter', close_date) AS DATE) AS quarter
    FROM booked_deals
    WHERE account_id IS NOT NULL AND amount IS NOT NULL AND close_date IS NOT NULL
), members AS (
    SELECT account_id, min(quarter) AS cohort_start,
        count(*) OVER (PARTITION BY min(quarter)) AS cohort_accounts
    FROM deals WHERE amount > 0 GROUP BY account_id
), quarters AS (
    SELECT cohort_start, date_diff('quarter', cohort_start, quarter) AS quarters_since,
        cohort_accounts, count(DISTINCT account_id) FILTER (amount < 0) AS churning_accounts,
        CAST(sum(amount) AS DECIMAL(28, 2)) AS net_acv
    FROM deals JOIN members USING (account_id)
    WHERE quarter >= cohort_start
    GROUP BY ALL
)
SELECT * EXCLUDE (initial),
    if(initial > 0, rounded_ratio(cumulative_acv, initial, 3), NULL) AS retention_ratio
FROM (
    SELECT *, CAST(sum(net_acv) OVER cohort AS DECIMAL(28, 2)) AS cumulative_acv,
        first(net_acv) OVER cohort AS initial
    FROM quarters
    WINDOW cohort AS (PARTITION BY cohort_start ORDER BY quarters_since)
)
