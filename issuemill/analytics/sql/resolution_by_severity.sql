SELECT
    coalesce(severity, 'unclassified') AS severity,
    year(created_at)::INT AS created_year,
    count(*) AS issue_count,
    count(closed_at) AS closed_count,
    avg(comment_count) AS mean_comments,
    median(hours_to_first_comment) AS median_hours_to_first_comment,
    median(resolution_days) AS median_resolution_days
FROM $mart_issue_lifecycle LEFT JOIN $logged_severities USING (issue_id)
GROUP BY ALL
