-- Every milestone row with its payload and typed fields.
SELECT
    raw_json ->> 'id' AS milestone_id,
    CASE WHEN regexp_full_match(raw_json ->> 'number', '-?[0-9]+') THEN (raw_json ->> 'number')::BIGINT END AS number,
    raw_json ->> 'title' AS title,
    raw_json ->> 'description' AS description,
    raw_json ->> 'state' AS state,
    try_cast(raw_json ->> 'due_on' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS due_on,
    try_cast(raw_json ->> 'created_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
    try_cast(raw_json ->> 'updated_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
    try_cast(raw_json ->> 'closed_at' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS closed_at,
    source_file,
    ingestion_timestamp,
    raw_json
FROM bronze_milestones
