-- The one row of "run" if all checks pass on the rows of "loaded" up to its run_at. The caller defines both.
WITH known AS (SELECT * FROM loaded WHERE ingestion_timestamp <= (SELECT run_at FROM run)),
bronze_issues AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'issues'),
bronze_comments AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'comments'),
bronze_labels AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'labels'),
bronze_milestones AS (SELECT * EXCLUDE (entity) FROM known WHERE entity = 'milestones')
SELECT * FROM run WHERE (SELECT bool_and(passed) FROM $quality_report)
