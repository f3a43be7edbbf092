-- The author embedded in every issue row and every comment row.
SELECT
    raw_json ->> '$.user.id' AS user_id,
    raw_json ->> '$.user.login' AS username,
    raw_json ->> '$.user.type' AS type,
    CASE raw_json ->> '$.user.site_admin' WHEN 'true' THEN true WHEN 'false' THEN false END AS site_admin,
    source_file,
    ingestion_timestamp
FROM (SELECT * FROM bronze_issues UNION ALL SELECT * FROM bronze_comments)
