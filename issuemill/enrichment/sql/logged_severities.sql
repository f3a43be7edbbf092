SELECT issue_id, severity, list_position(['critical', 'high', 'medium', 'low'], severity) AS gravity
FROM issues_enrich
WHERE gravity > 0
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY enriched_at DESC, gravity) = 1
