WITH models AS (
    SELECT * FROM $gold_row_counts
    UNION ALL SELECT 'silver_issues', count(*) FROM bronze_issues
    UNION ALL SELECT 'silver_comments', count(*) FROM bronze_comments
    UNION ALL SELECT 'silver_labels', count(*) FROM bronze_labels
    UNION ALL SELECT 'silver_milestones', count(*) FROM bronze_milestones
    UNION ALL SELECT 'silver_issues_labels', count(*) FROM $silver_issues_labels
    UNION ALL SELECT 'silver_users', count(*) FROM $dim_users
)
SELECT
    model,
    if(model LIKE 'silver%', 'view', 'table') AS materialization,
    row_count,
    count(passed) AS check_count,
    count(*) FILTER (NOT passed) AS failed_checks
FROM models LEFT JOIN $quality_report USING (model)
GROUP BY ALL
