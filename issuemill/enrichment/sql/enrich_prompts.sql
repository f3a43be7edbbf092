SELECT issue_id, concat(E'\n    Title:\n    ', title, E'\n\n    Body:\n    ', body, E'\n\n    ') AS prompt
FROM $pending_issues
