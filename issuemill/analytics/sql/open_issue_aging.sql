WITH open_issues AS (
    SELECT *, date_diff('microsecond', created_at, TIMESTAMP '2025-07-01') // 86400000000 AS age
    FROM $current_issues
    WHERE created_at < '2025-07-01' AND (closed_at IS NULL OR closed_at >= '2025-07-01')
)
SELECT
    repository,
    CASE WHEN age <= 6 THEN '0-6' WHEN age <= 29 THEN '7-29' WHEN age <= 364 THEN '30-364' ELSE '365+' END AS age_band,
    count(*) AS open_issues,
    count(*) - count(commented.issue_id) AS uncommented,
    min(created_at) AS oldest_created_at
FROM open_issues LEFT JOIN (SELECT DISTINCT issue_id FROM $resolved_comments) commented USING (issue_id)
GROUP BY ALL
