SELECT
    comment_id, issue_id, user_id, author_association, body, created_at, updated_at,
    strftime(created_at, '%Y%m%d')::INT AS created_date_key,
    strftime(updated_at, '%Y%m%d')::INT AS updated_date_key,
    ingestion_timestamp
FROM $resolved_comments
