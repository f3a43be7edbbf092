WITH daily AS (
    SELECT repository, created_at::DATE AS full_date, count(*) AS issues_created
    FROM $current_issues WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT
    d.repository, d.full_date, d.issues_created,
    avg(coalesce(earlier.issues_created, 0)) AS baseline_mean,
    stddev_pop(coalesce(earlier.issues_created, 0)) AS baseline_stddev
FROM (SELECT *, unnest(generate_series(1, 28))::INT AS days_back FROM daily WHERE issues_created >= 3) d
LEFT JOIN daily earlier
    ON earlier.repository IS NOT DISTINCT FROM d.repository AND earlier.full_date = d.full_date - days_back
GROUP BY ALL
HAVING d.issues_created > baseline_mean + 3 * baseline_stddev + 1e-9
