WITH payloads AS $all_payloads,
records AS (
    SELECT * FROM payloads
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY entity, record_id
        ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, raw_json DESC, source_file DESC
    ) = 1
)
SELECT
    entity, record_id, source_file,
    r.ingestion_timestamp AS last_seen_at,
    min(later.ingestion_timestamp) AS missing_since,
    count(*) AS loads_missed
FROM records r
JOIN (SELECT DISTINCT entity, source_file, ingestion_timestamp FROM payloads) later USING (entity, source_file)
WHERE later.ingestion_timestamp > r.ingestion_timestamp
GROUP BY ALL
