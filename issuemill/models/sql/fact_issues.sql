SELECT
    * EXCLUDE (source_file, ingestion_timestamp, repository, raw_json),
    strftime(created_at, '%Y%m%d')::INT AS created_date_key,
    strftime(updated_at, '%Y%m%d')::INT AS updated_date_key,
    strftime(closed_at, '%Y%m%d')::INT AS closed_date_key,
    source_file, ingestion_timestamp
FROM $current_issues
