SELECT * FROM $typed_issues
WHERE issue_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY issue_id ORDER BY ingestion_timestamp DESC, updated_at DESC NULLS LAST, raw_json DESC, source_file DESC
) = 1
