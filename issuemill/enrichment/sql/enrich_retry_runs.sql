SELECT
    issue_id,
    if(attempt_no IS NULL, 'pending', 'enriched') AS status,
    coalesce(attempt_no, 3) AS calls,
    severity,
    confidence
FROM $pending_issues LEFT JOIN (SELECT * FROM $valid_replies WHERE attempt_no BETWEEN 1 AND 3) USING (issue_id)
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY attempt_no) = 1
