SELECT region, product, row_number() OVER (market ORDER BY amount DESC, row_index) AS deal_rank,
    row_index, opp_name, manager, amount AS open_acv, amount / sum(amount) OVER market AS share
FROM due_open_deals
WINDOW market AS (PARTITION BY region, product)
QUALIFY deal_rank <= 10
