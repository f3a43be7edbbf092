-- Current comments with the id of the issue that they belong to.
SELECT c.*, o.issue_id
FROM $current_comments c
LEFT JOIN (SELECT issue_url, min(issue_id) AS issue_id FROM $current_issues GROUP BY ALL) o USING (issue_url)
