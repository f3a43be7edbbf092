WITH counts AS (
    SELECT repository, user_id, count(*) AS comment_count
    FROM $current_comments
    WHERE user_id IS NOT NULL AND (raw_json ->> '$.user.type') IS DISTINCT FROM 'Bot'
    GROUP BY ALL
),
ranked AS (
    SELECT
        repository,
        (row_number() OVER (PARTITION BY repository ORDER BY comment_count DESC, user_id))::INT AS place,
        user_id,
        comment_count,
        comment_count / sum(comment_count) OVER (PARTITION BY repository) AS share
    FROM counts
)
SELECT *, sum(share) OVER (PARTITION BY repository ORDER BY place) AS cumulative_share FROM ranked WHERE place <= 5
