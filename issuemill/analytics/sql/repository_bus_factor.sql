WITH people AS (
    SELECT repository, user_id, count(*) AS records
    FROM (SELECT * FROM $current_issues UNION ALL BY NAME SELECT * FROM $current_comments)
    WHERE user_id IS NOT NULL AND (raw_json ->> '$.user.type') IS DISTINCT FROM 'Bot'
    GROUP BY ALL
),
ranked AS (
    SELECT
        *,
        row_number() OVER busiest_first AS place,
        2 * sum(records) OVER busiest_first >= sum(records) OVER (PARTITION BY repository) AS reaches_half
    FROM people
    WINDOW busiest_first AS (PARTITION BY repository ORDER BY records DESC, user_id)
)
SELECT
    repository,
    count(*) AS contributors,
    sum(records)::BIGINT AS contributions,
    min(place) FILTER (reaches_half) AS bus_factor
FROM ranked
GROUP BY ALL
