SELECT issue_id, unnest(json_extract(raw_json, '$.labels[*]')) ->> 'id' AS label_id FROM $current_issues
