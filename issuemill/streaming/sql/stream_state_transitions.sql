SELECT
    issue_id,
    ingestion_timestamp AS observed_at,
    if(state = 'closed', 'closed', 'reopened') AS transition,
    lag(ingestion_timestamp) OVER loads AS previous_observed_at,
    closed_at
FROM $issue_versions
WHERE state IN ('open', 'closed')
WINDOW loads AS (PARTITION BY issue_id ORDER BY ingestion_timestamp)
QUALIFY state <> lag(state) OVER loads
