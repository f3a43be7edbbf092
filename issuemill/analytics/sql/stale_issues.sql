WITH last_comments AS (
    SELECT issue_id, user_id AS last_user_id, created_at AS last_comment_at
    FROM $resolved_comments
    WHERE user_id IS NOT NULL AND (raw_json ->> '$.user.type') IS DISTINCT FROM 'Bot' AND created_at < '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY created_at DESC, comment_id DESC) = 1
)
SELECT
    issue_id,
    repository,
    if(last_user_id IS NULL OR last_user_id = user_id, 'maintainers', 'author') AS waiting_on,
    greatest(created_at, last_comment_at) AS last_activity_at,
    (date_diff('microsecond', last_activity_at, TIMESTAMP '2025-07-01') // 86400000000)::INT AS idle_days
FROM $current_issues LEFT JOIN last_comments USING (issue_id)
WHERE created_at < '2025-07-01' AND (closed_at IS NULL OR closed_at >= '2025-07-01') AND idle_days >= 90
