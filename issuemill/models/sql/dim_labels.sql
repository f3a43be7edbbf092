SELECT * EXCLUDE (updated_at, raw_json) FROM $typed_labels
WHERE label_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY label_id ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, raw_json DESC, source_file DESC
) = 1
