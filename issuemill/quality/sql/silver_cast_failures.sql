WITH typed(entity, field_names) AS (
    VALUES ('issues', ['number', 'comments', 'locked', 'created_at', 'updated_at', 'closed_at']),
           ('comments', ['created_at', 'updated_at']),
           ('labels', ['default', 'created_at']),
           ('milestones', ['number', 'due_on', 'created_at', 'updated_at', 'closed_at'])
)
SELECT entity, record_id, field_name, raw_json ->> field_name AS raw_value, source_file, ingestion_timestamp
FROM (SELECT *, unnest(field_names) AS field_name FROM $all_payloads JOIN typed USING (entity))
WHERE raw_value IS NOT NULL AND CASE
    WHEN field_name IN ('number', 'comments') THEN NOT regexp_full_match(raw_value, '-?[0-9]+')
    WHEN field_name IN ('locked', 'default') THEN raw_value NOT IN ('true', 'false')
    ELSE try_cast(raw_value AS TIMESTAMPTZ) IS NULL
END
