SELECT *
FROM open_deal_coverage
WHERE region IN ('AMER', 'EMEA', 'APAC', 'JAPAN', 'DASH') AND product IS NOT NULL
