SELECT
    entity,
    source_file,
    TIMESTAMP '2025-07-04' AS ingestion_timestamp,
    try(line_text ->> 'id') AS record_id,
    try(line_text ->> 'body') AS body,
    CASE WHEN fault IS NULL THEN line_text END AS raw_json
FROM $newest_lines
WHERE fault IS NULL
