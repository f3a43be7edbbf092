-- Two fresh builds, one of them without the late load.
WITH early_issues AS (SELECT * FROM bronze_issues WHERE ingestion_timestamp::DATE <> '2025-06-02'),
early_comments AS (SELECT * FROM bronze_comments WHERE ingestion_timestamp::DATE <> '2025-06-02'),
early_labels AS (SELECT * FROM bronze_labels WHERE ingestion_timestamp::DATE <> '2025-06-02'),
early_milestones AS (SELECT * FROM bronze_milestones WHERE ingestion_timestamp::DATE <> '2025-06-02'),
earlier AS (
    WITH bronze_issues AS (SELECT * FROM early_issues),
    bronze_comments AS (SELECT * FROM early_comments),
    bronze_labels AS (SELECT * FROM early_labels),
    bronze_milestones AS (SELECT * FROM early_milestones)
    SELECT * FROM $gold_rows_by_key
)
SELECT table_name, record_key, if(count(*) = 2, 'updated', any_value(change)) AS change
FROM (SELECT *, 'deleted' AS change FROM earlier UNION ALL SELECT *, 'inserted' FROM $gold_rows_by_key)
GROUP BY table_name, record_key
HAVING count(DISTINCT contents) = count(*)
