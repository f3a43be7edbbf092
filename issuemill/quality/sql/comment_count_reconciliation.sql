SELECT issue_id, i.repository, i.comments AS reported, count(comment_id) AS loaded, reported - loaded AS missing
FROM $current_issues i LEFT JOIN $resolved_comments USING (issue_id)
GROUP BY issue_id, i.repository, i.comments
HAVING reported IS DISTINCT FROM loaded
