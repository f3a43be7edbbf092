WITH issues AS MATERIALIZED $fact_issues,
comments AS MATERIALIZED $fact_comments_full_refresh,
bridge AS MATERIALIZED $dim_issues_labels,
milestones AS MATERIALIZED $dim_milestones,
children AS (
    SELECT 'fact_issues' AS model, user_id, milestone_id, COLUMNS('_date_key')::VARCHAR FROM issues
    UNION ALL BY NAME SELECT 'fact_comments' AS model, issue_id, user_id, COLUMNS('_date_key')::VARCHAR FROM comments
    UNION ALL BY NAME SELECT 'dim_issues_labels' AS model, issue_id, label_id FROM bridge
    UNION ALL BY NAME SELECT 'dim_milestones' AS model, COLUMNS('_date_key')::VARCHAR FROM milestones
),
parents(suffix, value) AS (
    SELECT 'issue_id', issue_id FROM issues
    UNION ALL SELECT 'user_id', user_id FROM $dim_users
    UNION ALL SELECT 'label_id', label_id FROM $dim_labels
    UNION ALL SELECT 'milestone_id', milestone_id FROM milestones
    UNION ALL SELECT 'date_key', date_key::VARCHAR FROM $dim_dates
)
SELECT model, column_name, missing_value, count(*) AS child_rows
FROM (UNPIVOT children ON COLUMNS(* EXCLUDE model) INTO NAME column_name VALUE missing_value)
ANTI JOIN parents ON value = missing_value AND ends_with(column_name, suffix)
GROUP BY ALL
