WITH versions AS (
    SELECT source_file, modified_at, count(*) FILTER (fault IS NULL) AS good_lines
    FROM $checked_lines WHERE is_loadable GROUP BY ALL
),
seen AS (
    SELECT *
    FROM generate_series(TIMESTAMP '2025-07-02', TIMESTAMP '2025-07-05', INTERVAL 1 DAY) runs(run_at)
    JOIN versions ON modified_at < run_at
    QUALIFY modified_at = max(modified_at) OVER (PARTITION BY run_at, source_file)
),
compared AS (SELECT *, lag(modified_at) OVER (PARTITION BY source_file ORDER BY run_at) AS seen_before FROM seen)
SELECT
    run_at,
    source_file,
    modified_at,
    CASE WHEN seen_before IS NULL THEN 'new' WHEN seen_before = modified_at THEN 'unchanged' ELSE 'changed' END
        AS action,
    if(seen_before = modified_at, 0, good_lines) AS rows_loaded
FROM compared
