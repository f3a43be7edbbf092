WITH loads AS (SELECT entity, source_file, ingestion_timestamp, count(*) AS row_count FROM $all_payloads GROUP BY ALL)
SELECT
    entity,
    source_file,
    count(*) AS load_count,
    max(ingestion_timestamp) AS last_loaded_at,
    list(row_count ORDER BY ingestion_timestamp DESC)[1] AS last_rows,
    list(row_count ORDER BY ingestion_timestamp DESC)[2] AS previous_rows,
    max(ingestion_timestamp) < TIMESTAMP '2025-07-01' - INTERVAL 30 DAY AS is_stale
FROM loads
GROUP BY entity, source_file
