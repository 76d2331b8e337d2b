SELECT dataset, issue, count(*) AS hits, any_value(value ORDER BY alike DESC, value) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY dataset, issue, value) AS alike FROM dq_issue_log)
GROUP BY dataset, issue
