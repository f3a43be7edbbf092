WITH listed AS (
    SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY ingestion_timestamp) AS turn
    FROM $issue_versions
    WHERE json_type(raw_json, '$.labels') = 'ARRAY'
),
carried AS (SELECT issue_id, turn, unnest(json_extract(raw_json, '$.labels[*]')) ->> 'id' AS label_id FROM listed),
inherited AS (SELECT issue_id, turn + 1 AS turn, label_id FROM carried),
changes AS (
    SELECT *, 'added' AS change FROM (SELECT * FROM carried EXCEPT SELECT * FROM inherited)
    UNION ALL SELECT *, 'removed' FROM (SELECT * FROM inherited EXCEPT SELECT * FROM carried)
)
SELECT issue_id, ingestion_timestamp, label_id, change
FROM changes JOIN listed USING (issue_id, turn)
WHERE turn > 1 AND label_id IS NOT NULL
