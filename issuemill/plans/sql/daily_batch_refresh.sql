WITH loaded AS (SELECT entity, raw_json, ingestion_timestamp, source_file FROM $load_bronze_daily),
bronze_issues AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'issues'),
bronze_comments AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'comments'),
bronze_labels AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'labels'),
bronze_milestones AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'milestones'),
checks AS (SELECT bool_and(passed) FROM $quality_report)
SELECT
    m.issue_id, state, comment_count, unique_commenters, labels, resolution_days,
    backlog AS backlog_at_creation,
    CASE WHEN (SELECT * FROM checks) THEN severity END AS severity,
    (SELECT * FROM checks) AS checks_passed
FROM $mart_issue_lifecycle m
LEFT JOIN $mart_backlog_daily ON full_date = created_at::DATE
LEFT JOIN $valid_replies r ON r.issue_id = m.issue_id AND attempt_no = 1
