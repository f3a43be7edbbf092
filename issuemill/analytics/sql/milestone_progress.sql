SELECT
    milestone_id, m.title, due_on,
    count(issue_id) AS issue_count,
    count(i.closed_at) AS closed_count,
    count(*) FILTER (i.closed_at > due_on) AS closed_late,
    count(i.closed_at) / nullif(count(issue_id), 0) AS closed_share,
    (due_on < '2025-07-01' AND m.closed_at IS NULL) IS TRUE AS is_overdue
FROM $current_milestones m LEFT JOIN $current_issues i USING (milestone_id)
GROUP BY ALL
