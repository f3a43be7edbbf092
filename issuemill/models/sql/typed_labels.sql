-- Every label row with its payload and typed fields.
SELECT
    raw_json ->> 'id' AS label_id,
    raw_json ->> 'name' AS name,
    raw_json ->> 'color' AS color,
    raw_json ->> 'description' AS description,
    try_cast(raw_json ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    CASE raw_json ->> 'default' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_default,
    source_file,
    ingestion_timestamp,
    try_cast(raw_json ->> 'updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    raw_json
FROM bronze_labels
