-- The row counts after three undisturbed runs.
WITH loaded AS MATERIALIZED (
    SELECT entity, line_text AS raw_json, run_at AS ingestion_timestamp, source_file
    FROM $load_bronze_changed_files JOIN $checked_lines USING (source_file, modified_at)
    WHERE action <> 'unchanged' AND fault IS NULL AND run_at <= TIMESTAMP '2025-07-04'
),
passing_runs AS (
    (WITH run AS (SELECT TIMESTAMP '2025-07-02' AS run_at) SELECT * FROM $run_if_checks_pass)
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2025-07-03' AS run_at) SELECT * FROM $run_if_checks_pass)
    UNION ALL (WITH run AS (SELECT TIMESTAMP '2025-07-04' AS run_at) SELECT * FROM $run_if_checks_pass)
),
bronze_issues AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'issues'),
bronze_comments AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'comments'),
bronze_labels AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'labels'),
bronze_milestones AS (SELECT * EXCLUDE (entity) FROM loaded WHERE entity = 'milestones')
SELECT 'bronze_issues' AS table_name, count(*) AS row_count FROM bronze_issues
UNION ALL SELECT 'bronze_comments', count(*) FROM bronze_comments
UNION ALL SELECT 'bronze_labels', count(*) FROM bronze_labels
UNION ALL SELECT 'bronze_milestones', count(*) FROM bronze_milestones
UNION ALL SELECT * FROM $gold_row_counts
UNION ALL SELECT 'mart_issues_enriched', count(*) FROM $valid_replies WHERE attempt_no = 1 AND issue_id IN (
    SELECT raw_json ->> 'id' FROM bronze_issues WHERE ingestion_timestamp <= (SELECT max(run_at) FROM passing_runs)
)
