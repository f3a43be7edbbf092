SELECT issue_id, if(severity IS NULL, 'failed', 'enriched') AS status, severity, confidence
FROM $pending_issues LEFT JOIN (SELECT * FROM $valid_replies WHERE attempt_no = 1) USING (issue_id)
