WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY issue_id ORDER BY ingestion_timestamp)
        - row_number() OVER (PARTITION BY issue_id, state, title, milestone_id, locked ORDER BY ingestion_timestamp)
            AS run
    FROM $issue_versions
),
periods AS (
    SELECT issue_id, state, title, milestone_id, locked, run, min(ingestion_timestamp) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT
    issue_id, valid_from, lead(valid_from) OVER (PARTITION BY issue_id ORDER BY valid_from) AS valid_to,
    state, title, milestone_id, locked
FROM periods
