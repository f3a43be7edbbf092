SELECT
    issue_id,
    bool_and(e.title IS DISTINCT FROM i.title) AS title_changed,
    bool_and(e.body IS DISTINCT FROM i.body) AS body_changed,
    max(enriched_at) AS last_enriched_at
FROM $current_issues i JOIN issues_enrich e USING (issue_id)
GROUP BY ALL
HAVING bool_and(e.title IS DISTINCT FROM i.title OR e.body IS DISTINCT FROM i.body)
