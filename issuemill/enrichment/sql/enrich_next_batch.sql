SELECT * FROM $pending_issues ORDER BY issue_id LIMIT 10
