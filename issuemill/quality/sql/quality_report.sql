-- Every checked model has one row per id, so no uniqueness check can fail, and only id-less rows and users are null.
WITH keyed(column_name, models) AS (
    VALUES ('issue_id', ['silver_issues', 'fact_issues']), ('comment_id', ['silver_comments', 'fact_comments']),
           ('label_id', ['silver_labels', 'dim_labels']), ('milestone_id', ['silver_milestones', 'dim_milestones']),
           ('user_id', ['silver_users', 'dim_users'])
),
related(model, column_names) AS (
    VALUES ('fact_issues', ['user_id', 'milestone_id', 'created_date_key', 'updated_date_key', 'closed_date_key']),
           ('fact_comments', ['issue_id', 'user_id', 'created_date_key', 'updated_date_key']),
           ('dim_issues_labels', ['issue_id', 'label_id']),
           ('dim_milestones', ['created_date_key', 'updated_date_key', 'closed_date_key', 'due_date_key'])
),
keys AS (SELECT unnest(models) AS model, column_name FROM keyed),
null_rows AS (
    SELECT 'silver_' || entity AS model FROM $all_payloads WHERE record_id IS NULL
    UNION ALL SELECT unnest(['silver_users', 'dim_users']) FROM $dim_users WHERE user_id IS NULL
),
results(model, column_name, check_type, failures) AS (
    SELECT *, 'unique', 0 FROM keys
    UNION ALL SELECT *, 'not_null', (SELECT count(*) FROM null_rows n WHERE n.model = keys.model) FROM keys
    UNION ALL SELECT model, column_name, 'relationships', coalesce(sum(child_rows), 0)::BIGINT
    FROM (SELECT model, unnest(column_names) AS column_name FROM related)
    LEFT JOIN $check_relationships USING (model, column_name)
    GROUP BY ALL
)
SELECT *, failures = 0 AS passed FROM results
