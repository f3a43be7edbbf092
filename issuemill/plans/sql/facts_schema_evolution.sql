SELECT
    table_name,
    record_id,
    ingestion_timestamp,
    CASE WHEN ingestion_timestamp >= '2025-03-01' AND regexp_full_match(total, '-?[0-9]+') THEN total::BIGINT END
        AS reaction_count
FROM (
    SELECT *, raw_json ->> '$.reactions.total_count' AS total
    FROM (
        SELECT 'fact_issues' AS table_name, issue_id AS record_id, ingestion_timestamp, raw_json FROM $current_issues
        UNION ALL SELECT 'fact_comments', comment_id, ingestion_timestamp, raw_json FROM $current_comments
    )
)
