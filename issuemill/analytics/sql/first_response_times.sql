WITH responses AS MATERIALIZED (
    SELECT issue_id, comment_id, c.user_id AS responder_id, c.created_at AS responded_at
    FROM $resolved_comments c JOIN $current_issues i USING (issue_id)
    WHERE c.created_at >= i.created_at
      AND coalesce(c.user_id <> i.user_id, c.user_id IS NOT NULL)
      AND (c.raw_json ->> '$.user.type') IS DISTINCT FROM 'Bot'
),
earliest AS (
    SELECT * FROM responses QUALIFY rank() OVER (PARTITION BY issue_id ORDER BY responded_at, comment_id) = 1
)
SELECT issue_id, comment_id, responder_id, responded_at, date_diff('second', created_at, responded_at) AS wait_seconds
FROM $current_issues LEFT JOIN earliest USING (issue_id)
