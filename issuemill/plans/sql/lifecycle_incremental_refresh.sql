WITH earlier AS (SELECT * FROM $all_payloads WHERE ingestion_timestamp < '2025-06-15'),
old_mart AS (
    WITH bronze_issues AS (SELECT * FROM earlier WHERE entity = 'issues'),
    bronze_comments AS (SELECT * FROM earlier WHERE entity = 'comments'),
    bronze_labels AS (SELECT * FROM earlier WHERE entity = 'labels')
    SELECT * FROM $mart_issue_lifecycle
)
SELECT *, if(issue_id IN (SELECT issue_id FROM old_mart), 'updated', 'inserted') AS change
FROM (SELECT * FROM $mart_issue_lifecycle EXCEPT SELECT * FROM old_mart)
