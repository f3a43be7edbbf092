WITH orphans AS (SELECT issue_url, count(*) AS comment_count FROM $resolved_comments WHERE issue_id IS NULL GROUP BY 1),
former AS (SELECT issue_url, min(issue_id) AS former_issue_id FROM $typed_issues GROUP BY 1)
SELECT
    issue_url,
    CASE
        WHEN issue_url IS NULL THEN 'no_url'
        WHEN former_issue_id IS NOT NULL THEN 'url_changed'
        ELSE 'issue_not_loaded'
    END AS cause,
    former_issue_id,
    comment_count
FROM orphans LEFT JOIN former USING (issue_url)
