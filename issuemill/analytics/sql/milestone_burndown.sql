WITH issues AS (
    SELECT milestone_id, i.created_at::DATE AS created, i.closed_at::DATE AS closed, due_on::DATE AS due
    FROM $current_issues i JOIN $current_milestones USING (milestone_id)
    WHERE i.created_at IS NOT NULL
),
days AS (
    SELECT
        milestone_id,
        unnest(generate_series(min(least(created, closed)), max(greatest(created, closed)), INTERVAL 1 DAY)) AS day
    FROM issues GROUP BY milestone_id
)
SELECT
    milestone_id,
    day::DATE AS full_date,
    count(*) FILTER (created = day) AS issues_created,
    count(*) FILTER (closed = day) AS issues_closed,
    count(*) FILTER (created <= day) - count(*) FILTER (closed <= day) AS remaining,
    (due - day::DATE)::INT AS days_to_due
FROM days JOIN issues USING (milestone_id)
GROUP BY ALL
