-- A comment has the issue that owned its URL in the run that merged its current row.
WITH runs(run_at) AS (VALUES (TIMESTAMP '2025-03-01'), (TIMESTAMP '2025-05-01'), (TIMESTAMP 'infinity')),
issues_then AS (
    SELECT run_at, issue_id, issue_url
    FROM $typed_issues JOIN runs ON ingestion_timestamp < run_at
    QUALIFY row_number() OVER (
        PARTITION BY run_at, issue_id
        ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, raw_json DESC, source_file DESC
    ) = 1
),
merged AS (
    SELECT comment_id, issue_url, min(run_at) AS run_at
    FROM $current_comments JOIN runs ON ingestion_timestamp < run_at
    GROUP BY ALL
),
settled AS (
    SELECT comment_id, min(issue_id) AS issue_id
    FROM merged LEFT JOIN issues_then USING (run_at, issue_url)
    GROUP BY ALL
)
SELECT f.* REPLACE (settled.issue_id AS issue_id) FROM $fact_comments_full_refresh f JOIN settled USING (comment_id)
