WITH issues AS (
    SELECT label_name, date_trunc('month', created_at) AS created, date_trunc('month', closed_at) AS closed
    FROM $named_issues WHERE created_at IS NOT NULL
),
months AS (
    SELECT
        label_name,
        unnest(generate_series(min(least(created, closed)), max(greatest(created, closed)), INTERVAL 1 MONTH)) AS month
    FROM issues GROUP BY label_name
)
SELECT
    label_name,
    month::DATE AS month_start_date,
    count(*) FILTER (created = month) AS issues_created,
    count(*) FILTER (closed = month) AS issues_closed,
    count(*) FILTER (created <= month) - count(*) FILTER (closed <= month) AS backlog
FROM months JOIN issues USING (label_name)
GROUP BY ALL
