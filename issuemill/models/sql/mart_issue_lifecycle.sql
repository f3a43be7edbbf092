WITH comments AS $resolved_comments,
carried AS (SELECT issue_id, name FROM $dim_issues_labels JOIN $dim_labels USING (label_id)),
issues AS (
    SELECT i.issue_id, i.title, i.state, i.locked, i.created_at, i.updated_at, i.closed_at, talk.*, tags.*
    FROM $current_issues i,
    LATERAL (
        SELECT count(*), count(DISTINCT c.user_id), min(c.created_at), max(c.created_at)
        FROM comments c WHERE c.issue_id = i.issue_id
    ) talk(comment_count, unique_commenters, first_comment_at, last_comment_at),
    LATERAL (
        SELECT count(*), string_agg(name, ', ' ORDER BY name) FROM carried WHERE carried.issue_id = i.issue_id
    ) tags(label_count, labels)
),
spans AS (
    SELECT
        *,
        date_diff('second', created_at, first_comment_at) AS waited,
        date_diff('second', first_comment_at, last_comment_at) AS talked,
        date_diff('second', created_at, closed_at) AS lasted
    FROM issues
)
-- Whole-number arithmetic gives six decimals with halves away from zero.
SELECT
    * EXCLUDE (waited, talked, lasted),
    sign(waited) * ((abs(waited) * 1000000 + 1800) // 3600) / 1e6 AS hours_to_first_comment,
    sign(talked) * ((abs(talked) * 1000000 + 43200) // 86400) / 1e6 AS discussion_duration_days,
    sign(lasted) * ((abs(lasted) * 1000000 + 43200) // 86400) / 1e6 AS resolution_days
FROM spans
