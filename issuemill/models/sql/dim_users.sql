SELECT * FROM $authors
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ingestion_timestamp DESC, source_file, username NULLS LAST, type NULLS LAST, site_admin NULLS LAST
) = 1
