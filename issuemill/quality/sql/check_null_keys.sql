SELECT
    entity, field_name, source_file, ingestion_timestamp,
    count(*) - count(raw_json ->> ('$.' || field_name)) AS null_rows,
    count(*) AS total_rows
FROM (
    SELECT *, unnest(if(entity IN ('issues', 'comments'), ['id', 'user.id'], ['id'])) AS field_name FROM $all_payloads
)
GROUP BY ALL
HAVING null_rows > 0
