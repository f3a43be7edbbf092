WITH issues AS (
    SELECT repository, floor((created_at::DATE - DATE '2024-01-01') / 7) AS week FROM $current_issues
),
weeks AS (SELECT DISTINCT repository, unnest(range(60))::INT AS week FROM issues WHERE issues.week BETWEEN 0 AND 51),
counts AS (
    SELECT w.*, count(i.week) AS actual
    FROM weeks w LEFT JOIN issues i ON i.repository IS NOT DISTINCT FROM w.repository AND i.week = w.week
    GROUP BY ALL
),
lines AS (
    SELECT repository, regr_intercept(actual, week) AS intercept, regr_slope(actual, week) AS slope
    FROM counts WHERE week < 52 GROUP BY ALL
)
SELECT
    c.repository,
    DATE '2024-01-01' + 7 * week AS week_start,
    round(greatest(intercept + slope * week, 0), 6) AS forecast,
    actual
FROM counts c JOIN lines ON lines.repository IS NOT DISTINCT FROM c.repository
WHERE week >= 52
