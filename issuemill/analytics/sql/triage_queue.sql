SELECT
    repository,
    (row_number() OVER (PARTITION BY repository ORDER BY gravity, created_at NULLS LAST, issue_id))::INT AS place,
    issue_id, severity, title, created_at
FROM $current_issues JOIN $logged_severities USING (issue_id)
WHERE closed_at IS NULL
QUALIFY place <= 10
