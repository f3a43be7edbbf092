-- Every issue row with its payload and typed fields.
SELECT
    raw_json ->> 'id' AS issue_id,
    CASE WHEN regexp_full_match(raw_json ->> 'number', '-?[0-9]+') THEN (raw_json ->> 'number')::BIGINT END
        AS issue_number,
    raw_json ->> 'url' AS issue_url,
    raw_json ->> '$.user.id' AS user_id,
    raw_json ->> '$.milestone.id' AS milestone_id,
    raw_json ->> 'state' AS state,
    raw_json ->> 'title' AS title,
    raw_json ->> 'body' AS body,
    CASE WHEN regexp_full_match(raw_json ->> 'comments', '-?[0-9]+') THEN (raw_json ->> 'comments')::BIGINT END
        AS comments,
    CASE raw_json ->> 'locked' WHEN 'true' THEN true WHEN 'false' THEN false END AS locked,
    try_cast(raw_json ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(raw_json ->> 'updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    try_cast(raw_json ->> 'closed_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at,
    source_file,
    ingestion_timestamp,
    string_split(source_file, '/')[3] AS repository,
    raw_json
FROM bronze_issues
