WITH counts AS (
    SELECT
        entity,
        count(DISTINCT source_file) AS file_count,
        count(*) FILTER (fault = 'malformed') AS rejected_lines,
        count(source_file) FILTER (fault IS NULL) AS good_lines
    FROM (VALUES ('comments'), ('issues'), ('labels'), ('milestones')) entities(entity)
    LEFT JOIN $newest_lines USING (entity)
    GROUP BY ALL
)
SELECT
    entity,
    if(rejected_lines > 0, 'aborted', 'loaded') AS status,
    file_count,
    rejected_lines,
    if(rejected_lines > 0, 0, good_lines) AS rows_loaded
FROM counts
