-- Every comment row with its payload and typed fields.
SELECT
    raw_json ->> 'id' AS comment_id,
    raw_json ->> 'issue_url' AS issue_url,
    raw_json ->> '$.user.id' AS user_id,
    raw_json ->> 'author_association' AS author_association,
    raw_json ->> 'body' AS body,
    try_cast(raw_json ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(raw_json ->> 'updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    source_file,
    ingestion_timestamp,
    string_split(source_file, '/')[3] AS repository,
    raw_json
FROM bronze_comments
