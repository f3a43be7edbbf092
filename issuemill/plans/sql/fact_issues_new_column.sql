SELECT
    issue_id,
    state,
    CASE WHEN ingestion_timestamp >= '2025-05-01' THEN raw_json ->> 'author_association' END AS author_association,
    ingestion_timestamp
FROM $current_issues
