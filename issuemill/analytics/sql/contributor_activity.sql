WITH records AS (
    SELECT user_id, issue_id, repository, created_at FROM $current_issues
    UNION ALL BY NAME SELECT user_id, comment_id, issue_url, repository, created_at FROM $current_comments
)
SELECT
    user_id, username, type,
    count(issue_id) AS issues_opened,
    count(comment_id) AS comments_written,
    count(DISTINCT issue_url) AS threads_joined,
    count(DISTINCT repository) AS repositories,
    min(created_at) AS first_active_at,
    max(created_at) AS last_active_at
FROM $dim_users LEFT JOIN records USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
