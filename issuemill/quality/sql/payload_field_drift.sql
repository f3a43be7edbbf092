WITH objects AS (
    SELECT entity, ingestion_timestamp, raw_json, count(*) OVER (PARTITION BY entity, ingestion_timestamp) AS in_load
    FROM $all_payloads
    WHERE json_type(raw_json) = 'OBJECT'
),
fields AS (
    SELECT *, unnest(json_keys(raw_json)) AS field_name, unnest(json_type(raw_json, '$.*')) AS kind FROM objects
),
counts AS (
    SELECT
        entity,
        ingestion_timestamp,
        field_name,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END AS json_type,
        count(*) AS row_count,
        count(*) / any_value(in_load) AS share
    FROM fields
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY entity, field_name, json_type ORDER BY ingestion_timestamp) = 1 AS is_new
FROM counts
