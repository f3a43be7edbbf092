SELECT
    label_name,
    count(*) AS issue_count,
    count(days) AS resolved_count,
    avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days
FROM (SELECT label_name, date_diff('second', created_at, closed_at) / 86400 AS days FROM $named_issues)
GROUP BY ALL
