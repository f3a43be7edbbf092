WITH steps AS (
    SELECT
        issue_url,
        date_diff('second', lag(created_at) OVER thread, created_at) AS gap,
        user_id IS DISTINCT FROM lag(user_id) OVER thread AS is_other_speaker
    FROM $current_comments
    WHERE issue_url IS NOT NULL AND created_at IS NOT NULL
    WINDOW thread AS (PARTITION BY issue_url ORDER BY created_at, comment_id)
)
SELECT
    issue_url,
    count(*) AS comment_count,
    count(gap) FILTER (is_other_speaker) AS speaker_changes,
    max(gap) AS longest_gap_seconds,
    quantile_cont(gap::DOUBLE, 0.5) AS median_gap_seconds
FROM steps
GROUP BY ALL
