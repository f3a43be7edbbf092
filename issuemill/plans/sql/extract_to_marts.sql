-- Landed lines have their fields sorted by name, which decides between records that tie on updated_at.
WITH landed AS (
    SELECT
        entity,
        json_normalize(unnest(records))::VARCHAR AS raw_json,
        TIMESTAMP '2025-07-09' AS ingestion_timestamp,
        'raw/' || entity || '/' || url_encode(repository) AS source_file
    FROM (
        SELECT * FROM $read_pages
        WHERE status IN ('complete', 'truncated')
        QUALIFY run_no = max(run_no) OVER (PARTITION BY repository, entity)
    )
),
bronze_issues AS (SELECT * FROM landed WHERE entity = 'issues'),
bronze_comments AS (SELECT * FROM landed WHERE entity = 'comments'),
bronze_labels AS (SELECT * FROM landed WHERE entity = 'labels')
SELECT
    issue_id, url_decode(i.repository) AS repository, m.state, comment_count, unique_commenters, label_count, labels,
    hours_to_first_comment, resolution_days
FROM $mart_issue_lifecycle m JOIN $current_issues i USING (issue_id)
