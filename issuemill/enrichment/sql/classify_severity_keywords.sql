WITH matched AS (
    SELECT
        issue_id,
        translate(concat(title, chr(10), body), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text,
        list_filter(
            ['data loss', 'outage', 'vulnerability', 'crash', 'fail', 'slow', 'workaround', 'cosmetic',
             'documentation', 'typo'],
            lambda candidate: contains(text, candidate)
        )[1] AS keyword
    FROM $current_issues
)
SELECT
    issue_id,
    CASE
        WHEN keyword IN ('data loss', 'outage', 'vulnerability') THEN 'critical'
        WHEN keyword IN ('crash', 'fail', 'slow') THEN 'high'
        WHEN keyword IN ('cosmetic', 'documentation', 'typo') THEN 'low'
        ELSE 'medium'
    END AS severity,
    if(keyword IS NULL, 0.25, 0.6)::DOUBLE AS confidence,
    coalesce('The text mentions: ' || keyword, 'No keyword occurs.') AS reasoning,
    coalesce(keyword, '') AS evidence,
    'keyword-rules' AS model_name
FROM matched
