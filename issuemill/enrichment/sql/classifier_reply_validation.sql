WITH typed AS (
    SELECT *, try(json_type(reply_text, ['$', '$.severity', '$.confidence', '$.reasoning', '$.evidence'])) AS kinds
    FROM model_replies
),
judged AS (
    SELECT
        *,
        CASE
            WHEN reply_text IS NULL THEN 'no_reply'
            WHEN kinds[1] IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN list_count(kinds) < 5 OR list_contains(kinds, 'NULL') THEN 'missing_field'
            WHEN try(reply_text ->> 'severity') NOT IN ('critical', 'high', 'medium', 'low') THEN 'bad_severity'
            WHEN kinds[3] NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_confidence'
            WHEN try((reply_text ->> 'confidence')::DOUBLE) NOT BETWEEN 0 AND 1 THEN 'bad_confidence'
            WHEN kinds[4:5] <> ['VARCHAR', 'VARCHAR'] THEN 'bad_text'
            ELSE 'valid'
        END AS outcome,
        CASE WHEN outcome = 'valid' THEN reply_text END AS verdict
    FROM typed
)
SELECT
    call_id, issue_id, outcome,
    verdict ->> 'severity' AS severity,
    (verdict ->> 'confidence')::DOUBLE AS confidence,
    verdict ->> 'reasoning' AS reasoning,
    verdict ->> 'evidence' AS evidence
FROM judged
