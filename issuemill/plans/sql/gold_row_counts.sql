SELECT 'dim_users' AS model, count(*) AS row_count FROM $dim_users
UNION ALL SELECT 'dim_labels', count(*) FROM $dim_labels
UNION ALL SELECT 'dim_milestones', count(*) FROM $dim_milestones
UNION ALL SELECT 'dim_issues_labels', count(*) FROM $dim_issues_labels
UNION ALL SELECT 'dim_dates', count(*) FROM $dim_dates
UNION ALL SELECT 'fact_issues', count(*) FROM $current_issues
UNION ALL SELECT 'fact_comments', count(*) FROM $current_comments
UNION ALL SELECT 'mart_backlog_daily', count(*) FROM $mart_backlog_daily
UNION ALL SELECT 'mart_issue_lifecycle', count(*) FROM $current_issues
