SELECT comment_id, issue_url, issue_id, issue_id IS NOT NULL AS repaired
FROM $resolved_comments
WHERE comment_id IN (SELECT comment_id FROM $fact_comments_merge WHERE issue_id IS NULL)
