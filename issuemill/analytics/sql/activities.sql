-- What people opened or wrote, and when.
SELECT user_id, created_at
FROM (SELECT * FROM $current_issues UNION ALL BY NAME SELECT * FROM $current_comments)
WHERE user_id IS NOT NULL AND created_at IS NOT NULL AND (raw_json ->> '$.user.type') IS DISTINCT FROM 'Bot'
