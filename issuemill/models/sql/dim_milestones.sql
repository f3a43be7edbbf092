SELECT
    milestone_id, number, title, description, state, due_on, created_at, updated_at,
    strftime(created_at, '%Y%m%d')::INT AS created_date_key,
    strftime(updated_at, '%Y%m%d')::INT AS updated_date_key,
    strftime(closed_at, '%Y%m%d')::INT AS closed_date_key,
    strftime(due_on, '%Y%m%d')::INT AS due_date_key,
    source_file, ingestion_timestamp
FROM $current_milestones
