WITH pages AS MATERIALIZED (SELECT * FROM $read_pages WHERE run_no IN (1, 2)),
loaded AS MATERIALIZED (
    SELECT run_no, entity, raw_json, TIMESTAMP '2025-07-06' + to_days(run_no) AS ingestion_timestamp, source_file
    FROM (
        SELECT 0 AS run_no, entity, raw_json, source_file FROM $load_bronze_daily
        UNION ALL
        SELECT run_no, entity, json_normalize(unnest(records))::VARCHAR, 'raw/' || entity || '/' || url_encode(repository)
        FROM pages WHERE status IN ('complete', 'truncated')
    )
),
totals AS MATERIALIZED (
    (WITH run AS (SELECT 0 AS run_no) SELECT * FROM $run_totals)
    UNION ALL (WITH run AS (SELECT 1 AS run_no) SELECT * FROM $run_totals)
    UNION ALL (WITH run AS (SELECT 2 AS run_no) SELECT * FROM $run_totals)
),
logged AS (
    SELECT issue_id, min(t.run_no) AS run_no
    FROM (SELECT raw_json ->> 'id' AS issue_id, min(run_no) AS first_run FROM loaded WHERE entity = 'issues' GROUP BY 1)
    JOIN $valid_replies USING (issue_id)
    JOIN totals t ON attempt_no = t.run_no + 1 AND t.run_no >= first_run AND failed_checks = 0
    GROUP BY ALL
)
SELECT
    run_no,
    (SELECT count(DISTINCT repository) FROM pages p WHERE p.run_no = t.run_no AND status = 'failed') AS failed_extracts,
    (SELECT count(*) FROM loaded l WHERE l.run_no = t.run_no) AS rows_loaded,
    issue_rows,
    comment_rows,
    failed_checks,
    (SELECT count(*) FROM logged l WHERE l.run_no = t.run_no) AS classified,
    (SELECT count(*) FROM logged l WHERE l.run_no <= t.run_no) AS published_rows
FROM totals t
