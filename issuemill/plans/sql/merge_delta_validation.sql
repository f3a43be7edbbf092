WITH ids AS (SELECT source_file, ingestion_timestamp, issue_id, count(*) AS copies FROM $typed_issues GROUP BY ALL),
judged AS (
    SELECT
        *,
        bool_and(issue_id IS NOT NULL AND copies = 1) OVER (PARTITION BY source_file, ingestion_timestamp) AS accepted
    FROM ids
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY accepted, issue_id ORDER BY ingestion_timestamp, source_file) AS turn
    FROM judged
)
SELECT
    source_file,
    ingestion_timestamp,
    sum(copies)::BIGINT AS row_count,
    sum(if(issue_id IS NULL, copies, 0))::BIGINT AS null_keys,
    count(issue_id) FILTER (copies > 1) AS repeated_keys,
    accepted,
    count(*) FILTER (accepted AND turn = 1) AS inserted,
    count(*) FILTER (accepted AND turn > 1) AS replaced
FROM numbered
GROUP BY ALL
