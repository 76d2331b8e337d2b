-- The amounts of all four feeds that bear on the quarter, each in a column of its own.
SELECT region, product, manager, amount AS booked FROM booked_deals WHERE in_quarter
UNION ALL BY NAME SELECT region, product, manager, amount AS due FROM due_open_deals
UNION ALL BY NAME SELECT region, product, manager, amount AS expected FROM manager_forecasts
UNION ALL BY NAME SELECT region, product, net_new_acv_target AS goal FROM clean_targets
