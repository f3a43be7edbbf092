WITH issues AS $current_issues,
days AS (
    SELECT repository, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS full_date
    FROM (
        SELECT
            repository,
            min(created_at)::DATE AS first_day,
            max(greatest(created_at, updated_at, closed_at))::DATE AS last_day
        FROM issues GROUP BY ALL
    )
),
counted AS (
    SELECT
        *,
        (SELECT count(*) FROM issues i
         WHERE i.repository IS NOT DISTINCT FROM d.repository AND created_at::DATE = full_date) AS issues_created,
        (SELECT count(*) FROM issues i
         WHERE i.repository IS NOT DISTINCT FROM d.repository AND closed_at::DATE = full_date) AS issues_closed
    FROM days d
    WHERE year(full_date) BETWEEN 2010 AND 2035
)
SELECT *, (sum(issues_created - issues_closed) OVER (PARTITION BY repository ORDER BY full_date))::BIGINT AS backlog
FROM counted
