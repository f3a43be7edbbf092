WITH ages AS (
    SELECT
        if(json_type(raw_json, '$.pull_request') = 'OBJECT', 'pull_request', 'issue') AS kind,
        (date_diff('microsecond', created_at, coalesce(closed_at, ingestion_timestamp)) // 86400000000)::INT
            AS age_days,
        count(closed_at) AS closed_count,
        count(*) - count(closed_at) AS censored_count
    FROM $current_issues
    WHERE coalesce(closed_at, ingestion_timestamp) >= created_at
    GROUP BY ALL
),
risks AS (
    SELECT *, (sum(closed_count + censored_count) OVER (PARTITION BY kind ORDER BY age_days DESC))::BIGINT AS at_risk
    FROM ages
)
SELECT
    kind, age_days, at_risk, closed_count, censored_count,
    product(1 - closed_count / at_risk) OVER (PARTITION BY kind ORDER BY age_days) AS open_share
FROM risks
