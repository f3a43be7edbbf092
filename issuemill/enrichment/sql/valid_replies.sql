-- The first recorded reply to each attempt, where that is valid.
SELECT * FROM $classifier_reply_validation JOIN model_replies USING (call_id, issue_id)
QUALIFY row_number() OVER (PARTITION BY issue_id, attempt_no ORDER BY call_id) = 1 AND outcome = 'valid'
