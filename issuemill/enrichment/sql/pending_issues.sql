SELECT issue_id, title, body FROM $current_issues ANTI JOIN issues_enrich USING (issue_id)
