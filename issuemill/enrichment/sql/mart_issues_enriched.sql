SELECT * FROM issues_enrich UNION ALL SELECT * FROM $enrich_pending_issues
