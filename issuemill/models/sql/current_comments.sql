SELECT * FROM $typed_comments
WHERE comment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY comment_id
    ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, raw_json DESC, source_file DESC
) = 1
