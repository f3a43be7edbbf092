WITH versions AS (
    SELECT * FROM $authors
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ingestion_timestamp
        ORDER BY source_file, username NULLS LAST, type NULLS LAST, site_admin NULLS LAST
    ) = 1
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY user_id ORDER BY ingestion_timestamp)
        - row_number() OVER (PARTITION BY user_id, username, type, site_admin ORDER BY ingestion_timestamp) AS run
    FROM versions
),
periods AS (
    SELECT user_id, username, type, site_admin, run, min(ingestion_timestamp) AS valid_from FROM numbered GROUP BY ALL
)
SELECT
    user_id, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
    username, type, site_admin
FROM periods
