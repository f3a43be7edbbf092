-- The totals after the one row of "run", over the rows of "loaded" up to it. The caller defines both.
WITH known AS (SELECT * EXCLUDE (run_no) FROM loaded WHERE run_no <= (SELECT run_no FROM run)),
bronze_issues AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'issues'),
bronze_comments AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'comments'),
bronze_labels AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'labels'),
bronze_milestones AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'milestones')
SELECT
    run_no,
    (SELECT count(DISTINCT raw_json ->> 'id') FROM bronze_issues) AS issue_rows,
    (SELECT count(DISTINCT raw_json ->> 'id') FROM bronze_comments) AS comment_rows,
    (SELECT count(*) FROM $quality_report WHERE NOT passed) AS failed_checks
FROM run
