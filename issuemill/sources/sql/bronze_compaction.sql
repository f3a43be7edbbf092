WITH payloads AS (
    SELECT 'issues' AS entity, * FROM bronze_issues
    UNION ALL SELECT 'comments', * FROM bronze_comments
    UNION ALL SELECT 'labels', * FROM bronze_labels
    UNION ALL SELECT 'milestones', * FROM bronze_milestones
),
numbered AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY entity, source_file ORDER BY ingestion_timestamp)
            - dense_rank() OVER (PARTITION BY entity, source_file, raw_json ORDER BY ingestion_timestamp) AS missed_loads
    FROM payloads
)
SELECT
    entity, source_file, raw_json,
    min(ingestion_timestamp) AS first_loaded_at, max(ingestion_timestamp) AS last_loaded_at, count(*) AS copies
FROM numbered
GROUP BY entity, source_file, raw_json, missed_loads
