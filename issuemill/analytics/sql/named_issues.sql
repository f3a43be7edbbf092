-- Each current issue once under each of its label names.
SELECT DISTINCT
    issue_id,
    translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS label_name,
    i.created_at,
    i.closed_at
FROM $current_issues i JOIN $dim_issues_labels USING (issue_id) JOIN $dim_labels USING (label_id)
WHERE name IS NOT NULL
