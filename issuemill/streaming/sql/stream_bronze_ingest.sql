SELECT
    source_file, modified_at, entity,
    count(*) - count(fault) AS rows_loaded,
    count(DISTINCT try(line_text ->> 'id')) AS distinct_ids,
    count(fault) AS rows_rejected
FROM $checked_lines
WHERE is_loadable AND (fault IS NULL OR fault = 'malformed')
GROUP BY ALL
