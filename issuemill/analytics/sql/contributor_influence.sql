WITH RECURSIVE edges AS MATERIALIZED (
    SELECT c.user_id AS source, i.user_id AS target, count(*) AS weight
    FROM $resolved_comments c JOIN $current_issues i USING (issue_id)
    WHERE c.user_id <> i.user_id
    GROUP BY ALL
),
users AS MATERIALIZED (
    SELECT
        user_id,
        (SELECT sum(weight) FROM edges WHERE source = user_id) AS given,
        (SELECT coalesce(sum(weight), 0) FROM edges WHERE target = user_id)::BIGINT AS comments_received,
        count(*) OVER () AS n
    FROM (SELECT source AS user_id FROM edges UNION SELECT target FROM edges)
),
scores AS (
    SELECT 0 AS step, user_id, given, n, 1 / n AS score FROM users
    UNION ALL
    SELECT
        step + 1, user_id, given, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(given IS NULL, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * weight / given) AS inflow FROM scores JOIN edges ON source = user_id GROUP BY ALL
    ) ON target = user_id
    WHERE step < 20
)
SELECT user_id, score, comments_received FROM scores JOIN users USING (user_id) WHERE step = 20
