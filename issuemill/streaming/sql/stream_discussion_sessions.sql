WITH events AS (
    SELECT
        *,
        created_at > lag(created_at) OVER (PARTITION BY issue_url ORDER BY created_at) + INTERVAL 24 HOUR AS is_break
    FROM (SELECT DISTINCT comment_id, issue_url, created_at FROM $typed_comments)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT issue_url, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS comment_count
FROM (SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY issue_url ORDER BY created_at) AS session FROM events)
GROUP BY issue_url, session
