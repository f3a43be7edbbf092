WITH second_opinions AS (
    SELECT * FROM $classifier_reply_validation JOIN model_replies USING (call_id, issue_id)
    WHERE outcome = 'valid'
    QUALIFY row_number() OVER (PARTITION BY issue_id, model_name ORDER BY attempt_no, call_id) = 1
),
counts AS (
    SELECT model_name, l.severity AS logged_severity, s.severity AS replied_severity, count(*) AS issue_count
    FROM second_opinions s JOIN $logged_severities l USING (issue_id)
    GROUP BY ALL
)
SELECT *, issue_count / sum(issue_count) OVER (PARTITION BY model_name, logged_severity) AS share FROM counts
