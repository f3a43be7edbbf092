WITH events AS (
    SELECT 'created' AS kind, created_at::DATE AS full_date, user_id FROM $current_issues
    UNION ALL SELECT 'closed', closed_at::DATE, NULL FROM $current_issues
    UNION ALL SELECT 'commented', created_at::DATE, user_id FROM $current_comments
)
SELECT
    CASE grouping(year, quarter, month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
    END AS grain,
    year, quarter, month,
    count(*) FILTER (kind = 'created') AS issues_created,
    count(*) FILTER (kind = 'closed') AS issues_closed,
    count(*) FILTER (kind = 'commented') AS comments_created,
    count(*) FILTER (is_weekend) AS weekend_events,
    count(DISTINCT user_id) AS active_users
FROM events JOIN $dim_dates USING (full_date)
GROUP BY ROLLUP (year, quarter, month)
