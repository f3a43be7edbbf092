SELECT issue_id, title, body, severity, confidence, reasoning, evidence, model_name, replied_at AS enriched_at
FROM $pending_issues JOIN $valid_replies USING (issue_id)
WHERE attempt_no = 1
