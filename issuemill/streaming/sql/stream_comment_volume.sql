SELECT
    repository,
    date_trunc('hour', created_at) AS window_start,
    count(DISTINCT comment_id) AS comment_count,
    min(ingestion_timestamp) AS first_loaded_at
FROM $typed_comments
WHERE comment_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
