-- Folding in deliveries ends in the table that a full rebuild gives.
SELECT * FROM daily_pacing
