-- The rows of each key of eight gold tables, as a sorted list of texts.
SELECT table_name, record_key, list(content::VARCHAR ORDER BY content::VARCHAR) AS contents
FROM (
    SELECT 'fact_issues' AS table_name, issue_id AS record_key, to_json(t) AS content FROM $fact_issues t
    UNION ALL SELECT 'fact_comments', comment_id, to_json(t) FROM $fact_comments_full_refresh t
    UNION ALL SELECT 'dim_issues_labels', issue_id, to_json(t) FROM $dim_issues_labels t
    UNION ALL SELECT 'dim_users', user_id, to_json(t) FROM $dim_users t
    UNION ALL SELECT 'dim_labels', label_id, to_json(t) FROM $dim_labels t
    UNION ALL SELECT 'dim_milestones', milestone_id, to_json(t) FROM $dim_milestones t
    UNION ALL SELECT 'mart_issue_lifecycle', issue_id, to_json(t) FROM $mart_issue_lifecycle t
    UNION ALL SELECT 'mart_backlog_daily', date_key::VARCHAR, to_json(t) FROM $mart_backlog_daily t
)
GROUP BY ALL
