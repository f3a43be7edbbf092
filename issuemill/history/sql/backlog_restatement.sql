WITH early_rows AS (SELECT * FROM bronze_issues WHERE ingestion_timestamp < '2025-05-01'),
earlier AS (WITH bronze_issues AS (SELECT * FROM early_rows) SELECT * FROM $mart_backlog_daily)
SELECT
    full_date,
    earlier.backlog AS backlog_then,
    present.backlog AS backlog_now,
    present.issues_created - earlier.issues_created AS created_difference,
    present.issues_closed - earlier.issues_closed AS closed_difference,
    present.backlog - earlier.backlog AS backlog_difference
FROM earlier JOIN $mart_backlog_daily present USING (full_date)
