-- The rows of all four bronze tables.
SELECT *, raw_json ->> 'id' AS record_id, try_cast(raw_json ->> 'updated_at' AS TIMESTAMPTZ) AS updated_at
FROM (
    SELECT 'issues' AS entity, * FROM bronze_issues
    UNION ALL SELECT 'comments', * FROM bronze_comments
    UNION ALL SELECT 'labels', * FROM bronze_labels
    UNION ALL SELECT 'milestones', * FROM bronze_milestones
)
